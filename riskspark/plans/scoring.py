"""Risk scoring jobs.

``Scoring`` composes the operators over one set of inputs; each property is
one intermediate table, built lazily and shared by everything that needs
it, so one job is one Catalyst plan. The module-level functions are the
published jobs: each takes a session and the folder of input tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import diagnoses as dx
from ..operators import factors as fx
from ..operators import members as mb
from ..operators import scores as sc
from ..sources.readers import Inputs
from ..sources.value_sets import adjustment_rates

DEFAULT_PAYMENT_YEAR = 2026


class Scoring:
    """The scoring mart over one set of inputs."""

    def __init__(self, inputs: Inputs, rates: DataFrame | None = None,
                 periods: DataFrame | None = None):
        self.inputs = inputs
        self.spark = inputs.spark
        self._rates = rates
        self._periods = periods

    # -- periods and members -------------------------------------------------
    @cached_property
    def periods(self) -> DataFrame:
        """Collection periods, computed once per job: at most twelve rows a year."""
        if self._periods is not None:
            return self._periods
        periods = mb.collection_periods(self.inputs.medical_claim).persist()
        periods.count()
        return periods

    @cached_property
    def medicare_eligibility(self) -> DataFrame:
        return mb.medicare_eligibility(self.inputs.eligibility)

    @cached_property
    def spans_by_year(self) -> DataFrame:
        return mb.enrollment_spans_by_year(self.medicare_eligibility, self.periods)

    @cached_property
    def member_years(self) -> DataFrame:
        return mb.member_years(self.spans_by_year)

    @cached_property
    def segments(self) -> DataFrame:
        """Member segments by state: one or two rows a member and year, cheap to work out again."""
        return mb.member_segments(self.member_years, self.inputs.patient, self.periods)

    @cached_property
    def member_months(self) -> DataFrame:
        return mb.member_months_by_year(self.inputs.member_month)

    # -- claims and HCCs -----------------------------------------------------
    @cached_property
    def cpt(self) -> DataFrame:
        return self.inputs.derived(
            "cpt_by_year", lambda i: dx.cpt_by_year(i.reference("code_lists")))

    @cached_property
    def eligible_lines(self) -> DataFrame:
        return dx.eligible_claim_lines(self.inputs.medical_claim, self.cpt, self.periods)

    @cached_property
    def line_copies(self) -> DataFrame:
        """Eligible lines with their copies, for steps that drop copies later anyway."""
        return dx.eligible_claim_lines(self.inputs.medical_claim, self.cpt, self.periods, distinct=False)

    @cached_property
    def eligible_diagnoses(self) -> DataFrame:
        return dx.eligible_diagnoses(self.line_copies, self.inputs.conditions)

    @cached_property
    def hcc_map(self) -> DataFrame:
        return self.inputs.derived("hcc_map", lambda i: dx.hcc_map(i.reference("icd_hcc_map")))

    @cached_property
    def excludes(self) -> DataFrame:
        return self.inputs.derived(
            "exclusion_maps", lambda i: dx.exclusion_maps(i.reference("hcc_catalog")))

    @cached_property
    def year_hccs(self) -> DataFrame:
        firsts = dx.hcc_first_dates(self.line_copies, self.inputs.conditions, self.hcc_map)
        return dx.member_year_hccs(firsts)

    @cached_property
    def hcc_sets_by_cutoff(self) -> DataFrame:
        return dx.hcc_sets_by_cutoff(self.year_hccs, self.periods, self.excludes)

    # -- factors and scores ----------------------------------------------------
    @cached_property
    def coefficients(self) -> DataFrame:
        return self.inputs.reference("hcc_coefficients")

    @cached_property
    def rates(self) -> DataFrame:
        return self._rates if self._rates is not None else adjustment_rates(self.spark)

    @cached_property
    def demographic_coefficients(self) -> DataFrame:
        return self.inputs.derived(
            "demographic_coefficients",
            lambda i: fx.demographic_coefficients(i.reference("hcc_coefficients")))

    @cached_property
    def factor_lookup(self) -> DataFrame:
        return self.inputs.derived(
            "factor_lookup", lambda i: fx.factor_lookup(i.reference("hcc_coefficients")))

    @cached_property
    def demographic(self) -> DataFrame:
        return fx.demographic_rows(self.segments, self.demographic_coefficients)

    @cached_property
    def scored(self) -> DataFrame:
        """Scored rows by state; everything up to the monthly scores is worked out on them."""
        return fx.scored_states(self.demographic, self.year_hccs, self.excludes)

    @cached_property
    def state_ledger(self) -> DataFrame:
        return fx.risk_factor_ledger(fx.factor_rows(self.scored, self.factor_lookup))

    @cached_property
    def state_scores(self) -> DataFrame:
        """Scores by factor type of every state."""
        raw = sc.raw_risk_scores(self.state_ledger)
        return sc.scores_by_factor_type(sc.adjusted_risk_scores(raw, self.rates), self.member_months)

    def family(self, name: str) -> DataFrame:
        """The factor rows of one coefficient family."""
        return fx.family(self.scored, self.factor_lookup, name)

    @cached_property
    def ledger(self) -> DataFrame:
        return mb.at_each_cutoff(self.state_ledger)

    @cached_property
    def raw(self) -> DataFrame:
        return mb.at_each_cutoff(sc.raw_risk_scores(self.state_ledger))

    @cached_property
    def adjusted(self) -> DataFrame:
        return mb.at_each_cutoff(sc.adjusted_risk_scores(sc.raw_risk_scores(self.state_ledger), self.rates))

    @cached_property
    def by_factor_type(self) -> DataFrame:
        return mb.at_each_cutoff(self.state_scores)

    @cached_property
    def monthly(self) -> DataFrame:
        return mb.at_each_cutoff(sc.scores_monthly(self.state_scores))

    # -- annual path -----------------------------------------------------------
    #
    # Annual tables need only each member's latest cutoff of the payment year.
    # Demographic rows are cheap (one or two per member, version and year), so the
    # latest cutoff is found there and the claims side, factors and scores are
    # computed for that one cutoff instead of all twelve.

    def latest_demographic(self, payment_year: int, require_rate: bool = True) -> DataFrame:
        """Demographic rows at each member's latest cutoff of the payment year.

        With ``require_rate`` only versions with an adjustment rate count, as
        for scores; without it every demographic row counts, as for the
        factor ledger.
        """
        demo = mb.at_last_cutoff(self.demographic.where(F.col("payment_year") == payment_year))
        if require_rate:
            demo = demo.join(F.broadcast(self.rates.select("model_version", "payment_year")),
                             ["model_version", "payment_year"], "left_semi")
        return sc.at_latest_cutoff(demo, payment_year)

    def year_hccs_for(self, payment_year: int) -> DataFrame:
        """HCC first dates of one payment year, reading only its collection year's claims."""
        lines = dx.eligible_claim_lines(self.inputs.medical_claim, self.cpt, self.periods,
                                        distinct=False, collection_year=payment_year - 1)
        firsts = dx.hcc_first_dates(lines, self.inputs.conditions, self.hcc_map)
        return dx.member_year_hccs(firsts)

    def ledger_for(self, demo: DataFrame, payment_year: int | None = None) -> DataFrame:
        hccs = self.year_hccs if payment_year is None else self.year_hccs_for(payment_year)
        scored = fx.scored_rows(demo, hccs, self.excludes)
        return fx.risk_factor_ledger(fx.factor_rows(scored, self.factor_lookup))

    def monthly_for(self, demo: DataFrame, payment_year: int | None = None) -> DataFrame:
        raw = sc.raw_risk_scores(self.ledger_for(demo, payment_year))
        return sc.scores_monthly(sc.scores_by_factor_type(
            sc.adjusted_risk_scores(raw, self.rates), self.member_months))

    def annual(self, payment_year: int = DEFAULT_PAYMENT_YEAR) -> DataFrame:
        """Annual scores: the monthly scores at each member's latest cutoff."""
        return self.monthly_for(self.latest_demographic(payment_year), payment_year) \
            .select(*sc.ANNUAL_OUTPUT)

    def annual_factors(self, payment_year: int = DEFAULT_PAYMENT_YEAR) -> DataFrame:
        """The factor ledger at each member's latest cutoff of the payment year."""
        demo = self.latest_demographic(payment_year, require_rate=False)
        return self.ledger_for(demo, payment_year).select(*sc.FACTORS_ANNUAL_OUTPUT)

    def annual_hccs(self, payment_year: int = DEFAULT_PAYMENT_YEAR):
        """Hierarchical HCCs of scored members at their latest cutoff of the year."""
        latest = self.latest_demographic(payment_year).select(
            *fx.MEMBER, "payment_year", "collection_start_date", "collection_end_date").distinct()
        rows = latest.join(self.year_hccs_for(payment_year), [*fx.MEMBER, "payment_year"])
        sets = dx.hcc_sets(rows, self.excludes)
        return dx.hierarchical_hccs(sets), latest


def scoring(spark: SparkSession, root: str, **kw) -> Scoring:
    return Scoring(Inputs(spark, root, **kw))


# -- published jobs -------------------------------------------------------------

def collection_periods(spark: SparkSession, root: str) -> DataFrame:
    """Monthly collection cutoffs spanning the claims."""
    return scoring(spark, root).periods


def medicare_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Medicare or unlabelled enrollment spans without plan-level repeats."""
    return scoring(spark, root).medicare_eligibility


def enrollment_spans_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Spans touching each payment year's two-year window, clipped to it."""
    return scoring(spark, root).spans_by_year


def latest_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """The span that supplies status codes, per member and payment year."""
    return mb.latest_eligibility(scoring(spark, root).member_years)


def covered_months(spark: SparkSession, root: str) -> DataFrame:
    """Distinct covered months per member in each payment year's window."""
    return mb.covered_months(scoring(spark, root).member_years)


def member_enrollment_status(spark: SparkSession, root: str) -> DataFrame:
    """New or Continuing status per member and cutoff."""
    s = scoring(spark, root)
    return mb.member_enrollment_status(s.member_years, s.periods)


def member_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Payment-year age and model age band per member and cutoff."""
    s = scoring(spark, root)
    return mb.member_age_band(s.member_years, s.inputs.patient, s.periods)


def member_segments(spark: SparkSession, root: str) -> DataFrame:
    """The full scoring segment per member and cutoff."""
    return mb.at_each_cutoff(scoring(spark, root).segments).select(*mb.SEGMENT_OUTPUT)


def member_months_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Enrolled months per member and calendar year."""
    return scoring(spark, root).member_months


def continuous_enrollment_spans(spark: SparkSession, root: str) -> DataFrame:
    """Maximal continuous Medicare coverage spans per member."""
    return mb.continuous_enrollment_spans(scoring(spark, root).medicare_eligibility)


def eligible_claim_lines(spark: SparkSession, root: str) -> DataFrame:
    """Claim lines whose diagnoses may count for risk scoring."""
    return scoring(spark, root).eligible_lines


def eligible_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """ICD-10-CM diagnoses on eligible claim lines."""
    return scoring(spark, root).eligible_diagnoses


def diagnoses_by_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Eligible diagnoses repeated for each later cutoff of their year."""
    s = scoring(spark, root)
    return dx.diagnoses_by_cutoff(s.eligible_diagnoses, s.periods)


def member_hccs_by_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """HCCs per member, version and cutoff before the hierarchy."""
    return dx.member_hccs_by_cutoff(scoring(spark, root).hcc_sets_by_cutoff)


def hierarchical_hccs(spark: SparkSession, root: str) -> DataFrame:
    """HCCs per member, version and cutoff after the hierarchy."""
    return dx.hierarchical_hccs(scoring(spark, root).hcc_sets_by_cutoff)


def demographic_factors(spark: SparkSession, root: str) -> DataFrame:
    """Demographic coefficient and model code per member, version and cutoff."""
    return fx.demographic_factors(scoring(spark, root).demographic)


def disease_factors(spark: SparkSession, root: str) -> DataFrame:
    """One disease coefficient per surviving HCC of scored members."""
    return scoring(spark, root).family("disease")


def disease_interaction_factors(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients for listed HCC pairs that a member holds both of."""
    return scoring(spark, root).family("disease_interaction")


def disabled_interaction_factors(spark: SparkSession, root: str) -> DataFrame:
    """Disabled-by-HCC coefficients for disabled members under 65."""
    return scoring(spark, root).family("disabled_interaction")


def enrollment_interaction_factors(spark: SparkSession, root: str) -> DataFrame:
    """Originally-disabled and institutional-Medicaid coefficients."""
    return scoring(spark, root).family("enrollment_interaction")


def hcc_count_factors(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient for the number of HCCs a member holds."""
    return scoring(spark, root).family("payment_hcc_count")


def patient_risk_factors_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Every coefficient behind each member's monthly score."""
    return scoring(spark, root).ledger


def raw_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring(spark, root).raw.drop(*sc.CARRIED)


def adjusted_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring(spark, root).adjusted.select(
        *fx.MEMBER, "factor_type", "model_version", "payment_year", "collection_end_date",
        "weighted_risk_score", "normalized_risk_score", "payment_risk_score")


def patient_risk_scores_by_factor_type(spark: SparkSession, root: str) -> DataFrame:
    return scoring(spark, root).by_factor_type.select(*sc.BY_FACTOR_TYPE_OUTPUT)


def patient_risk_scores_monthly(spark: SparkSession, root: str) -> DataFrame:
    return scoring(spark, root).monthly.select(*sc.MONTHLY_OUTPUT)


def patient_risk_scores(spark: SparkSession, root: str,
                        payment_year: int = DEFAULT_PAYMENT_YEAR) -> DataFrame:
    """Annual scores per member at their latest cutoff of the payment year."""
    return scoring(spark, root).annual(payment_year)


def patient_risk_factors(spark: SparkSession, root: str,
                         payment_year: int = DEFAULT_PAYMENT_YEAR) -> DataFrame:
    """The factor ledger at each member's latest cutoff of the payment year."""
    return scoring(spark, root).annual_factors(payment_year)

