"""Recapture jobs, built on the scoring and suspecting marts.

Recapture reads members, demographic factors and eligible claims from
scoring and the coding history and suspect list from suspecting. The
enriched evidence and the resolved gaps are each used several times, so they
are computed once and written to the session's checkpoint folder
(``cut="checkpoint"``, the default): that cuts the long lineage, so later
plans stay shallow and cheap to analyse, and survives lost executors.
``cut="persist"`` keeps them in memory and on local disk instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import diagnoses as dx
from ..operators import recapture as rc
from ..operators.members import at_last_cutoff
from ..session import ensure_checkpoint_dir
from ..sources.readers import Inputs
from .output import materialize
from .scoring import Scoring
from .suspecting import DEFAULT_AS_OF, Suspecting


class Recapture:
    """The recapture mart over one set of inputs."""

    def __init__(self, inputs: Inputs, as_of_date: str = DEFAULT_AS_OF,
                 chronic_override: DataFrame | None = None,
                 external_suspects: DataFrame | None = None, cut: str = "checkpoint"):
        self.inputs = inputs
        self.scoring = Scoring(inputs)
        self.suspecting = Suspecting(inputs, as_of_date)
        self.chronic_override = chronic_override
        self.external_suspects = external_suspects
        self.cut = cut

    def _cut(self, df: DataFrame) -> DataFrame:
        if self.cut == "checkpoint":
            ensure_checkpoint_dir(self.inputs.spark)
            return df.checkpoint(eager=True)
        if self.cut == "persist":
            return df.persist()
        return df

    @cached_property
    def catalog(self) -> DataFrame:
        return self.inputs.reference("hcc_catalog")

    @cached_property
    def chronic(self) -> DataFrame:
        return rc.chronic_hccs(self.catalog, self.chronic_override)

    @cached_property
    def coefficient_hierarchy(self) -> DataFrame:
        return rc.coefficient_hierarchy(self.inputs.reference("hcc_coefficients"), self.catalog)

    @cached_property
    def beneficiaries(self) -> DataFrame:
        return rc.eligible_beneficiaries(self.scoring.segments)

    @cached_property
    def coded(self) -> DataFrame:
        return rc.coded_hccs(self.suspecting.coded, dx.eligible_claims(self.scoring.line_copies, self.inputs.conditions))

    @cached_property
    def suspects(self) -> DataFrame:
        return rc.suspect_hcc_evidence(self.suspecting.list_all, self.external_suspects)

    @cached_property
    def member_years(self) -> DataFrame:
        """What evidence asks of its member; segments are kept, as codes, eligibility and later the gaps all read them."""
        self.scoring.segments.persist()
        return rc.member_year_facts(at_last_cutoff(self.scoring.demographic), self.beneficiaries)

    @cached_property
    def evidence(self) -> DataFrame:
        return self._cut(rc.recapture_evidence(self.coded.unionByName(self.suspects), rc.category_facts(self.catalog, self.chronic),
                                               self.member_years, self.inputs.medical_claim))

    @cached_property
    def recapturable(self) -> DataFrame:
        return rc.recapturable_hccs(self.evidence)

    @cached_property
    def expected(self) -> DataFrame:
        return rc.expected_gaps(self.recapturable)

    @cached_property
    def classified(self) -> DataFrame:
        return rc.classified_gaps(self.recapturable, self.expected)

    @cached_property
    def resolved(self) -> DataFrame:
        return self._cut(rc.resolve_gaps(self.classified, self.beneficiaries))

    @cached_property
    def gap_status(self) -> DataFrame:
        return rc.gap_status(self.resolved)

    @cached_property
    def hcc_status(self) -> DataFrame:
        return rc.hcc_status(self.evidence, self.resolved)

    @cached_property
    def rates_monthly(self) -> DataFrame:
        return rc.recapture_rates_monthly(self.hcc_status)

    @cached_property
    def rates(self) -> DataFrame:
        return rc.recapture_rates(self.rates_monthly)

    @cached_property
    def rates_ytd(self) -> DataFrame:
        return rc.recapture_rates_ytd(self.rates_monthly)


def recapture(spark: SparkSession, root: str, as_of_date: str = DEFAULT_AS_OF,
              **kw) -> Recapture:
    return Recapture(Inputs(spark, root), as_of_date, **kw)


# -- published jobs -------------------------------------------------------------

def chronic_hccs(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root, cut="none").chronic


def coefficient_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root, cut="none").coefficient_hierarchy


def equivalent_coefficient_hccs(spark: SparkSession, root: str) -> DataFrame:
    return rc.equivalent_coefficient_hccs(
        recapture(spark, root, cut="none").coefficient_hierarchy)


def eligible_beneficiaries(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root, cut="none").beneficiaries


def coded_hccs(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root, cut="none").coded


def suspect_hcc_evidence(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root, cut="none").suspects


def recapture_evidence(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root, cut="none").evidence


def recapturable_hccs(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root).recapturable


def expected_gaps(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root).expected


def classified_gaps(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root).classified


def gap_status(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root).gap_status


def hcc_status(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root).hcc_status


def recapture_rates_monthly(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root).rates_monthly


def recapture_rates(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root).rates


def recapture_rates_ytd(spark: SparkSession, root: str) -> DataFrame:
    return recapture(spark, root).rates_ytd


def open_gaps_by_npi(spark: SparkSession, root: str) -> DataFrame:
    return rc.open_gaps_by_npi(recapture(spark, root).hcc_status)


def recapture_mart_refresh(spark: SparkSession, root: str, as_of_date: str = DEFAULT_AS_OF,
                           out: str | None = None) -> DataFrame:
    """Publish the five recapture tables under one run stamp; returns their row counts."""
    import datetime as _dt

    from pyspark.sql import functions as F

    from ..sources import sinks

    r = recapture(spark, root, as_of_date)
    run_id = sinks.new_run_id()
    run_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    gaps = materialize(r.gap_status, "gap_status", out, run_id, run_at)
    status = materialize(r.hcc_status, "hcc_status", out, run_id, run_at)
    monthly = materialize(rc.recapture_rates_monthly(status), "recapture_rates_monthly", out,
                          run_id, run_at)
    annual = materialize(rc.recapture_rates(monthly), "recapture_rates", out, run_id, run_at)
    ytd = materialize(rc.recapture_rates_ytd(monthly), "recapture_rates_monthly_ytd", out,
                      run_id, run_at)
    tables = [("gap_status", gaps), ("hcc_status", status), ("recapture_rates_monthly", monthly),
              ("recapture_rates", annual), ("recapture_rates_monthly_ytd", ytd)]
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(run_id).alias("run_id"), "row_count")
        for name, df in tables]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df
