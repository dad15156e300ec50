"""Recapture: were last year's chronic conditions documented again?

Evidence (billed categories and suspects) is looked at one member and model version at a
time. What concerns a member as a whole, such as its gaps, its categories of a year or the best rank in
each hierarchy group, is gathered into arrays on one row: a few hundred entries at most, however
many claims stand behind them. Rules are array expressions on that row, and evidence looks its
answers up there with a single join. All gathering is combined before the shuffle, so a
member with a tenth of all claims is no larger a task than any other. A null payer never
matches, so such members have no gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MEMBER, SCORE, coefficient, risk_model_code
from ..sources.value_sets import V24

NO_HIERARCHY = "no hierarchy"
CLOSED_EQUIVALENT = "closed - equivalent coefficient hcc in hierarchy group"
CLOSED_HIGHER = "closed - higher coefficient hcc in hierarchy group"
CLOSED_LOWER = "closed - lower coefficient hcc in hierarchy group"
INELIGIBLE = "ineligible for recapture"

EVIDENCE_COLUMNS = [*MEMBER, "claim_id", "recorded_date", "model_version", "hcc_code",
                    "hcc_description", "reason", "hcc_type", "hcc_source", "suspect_hcc_flag",
                    "eligible_claim_flag"]


def chronic_hccs(hcc_catalog: DataFrame, override: DataFrame | None = None) -> DataFrame:
    """The chronic HCC list; a user-supplied list replaces it entirely."""
    if override is not None:
        return override.select("model_version", "hcc_code",
                               F.col("chronic_flag").cast("int").alias("chronic_flag")).distinct()
    return (hcc_catalog.where(F.col("chronic_flag") == 1)
            .select("model_version", "hcc_code", F.lit(1).alias("chronic_flag")).distinct())


def hierarchy_flat(hcc_catalog: DataFrame) -> DataFrame:
    """One row per version, HCC and hierarchy group with its rank."""
    return (hcc_catalog.dropDuplicates(["model_version", "hcc_code"])
            .select("model_version", "hcc_code", F.explode("hierarchy").alias("h"))
            .select("model_version", "hcc_code",
                    F.col("h.hcc_hierarchy_group").alias("hcc_hierarchy_group"),
                    F.col("h.hcc_hierarchy_group_rank").alias("hcc_hierarchy_group_rank"))
            .distinct())


def coefficient_hierarchy(coef: DataFrame, hcc_catalog: DataFrame) -> DataFrame:
    """Disease coefficients with model code and hierarchy group and rank."""
    disease = coef.where(F.col("factor_set") == "disease").select(
        "model_version", "hcc_code", coefficient().alias("coefficient"),
        risk_model_code("medicaid_status", "dual_status", "orec", "institutional_status")
        .alias("risk_model_code"))
    j = disease.join(hierarchy_flat(hcc_catalog), ["model_version", "hcc_code"],
                     "left")
    return j.select("model_version", "hcc_code", "risk_model_code", "coefficient",
                    F.coalesce("hcc_hierarchy_group", F.lit(NO_HIERARCHY))
                    .alias("hcc_hierarchy_group"),
                    F.coalesce("hcc_hierarchy_group_rank", F.lit(1))
                    .alias("hcc_hierarchy_group_rank")).distinct()


def equivalent_coefficient_hccs(coef_hier: DataFrame) -> DataFrame:
    """Rows whose group, model code and coefficient are shared by another HCC."""
    w = Window.partitionBy("model_version", "hcc_hierarchy_group", "risk_model_code",
                           "coefficient")
    return (coef_hier.withColumn("_codes", F.size(F.collect_set("hcc_code").over(w)))
            .where(F.col("_codes") > 1)
            .select("model_version", "hcc_hierarchy_group", "risk_model_code", "coefficient",
                    "hcc_code", "hcc_hierarchy_group_rank"))


def eligible_beneficiaries(segments: DataFrame) -> DataFrame:
    """Members with a known age band per collection year (ESRD would be excluded)."""
    return (segments.where(F.col("age_group").isNotNull()
                           & ~F.coalesce(F.col("enrollment_status") == "ESRD", F.lit(False)))
            .select(*MEMBER, (F.col("payment_year") - 1).cast("int").alias("collection_year"))
            .distinct())


def coded_hccs(cwh: DataFrame, eligible_claims: DataFrame) -> DataFrame:
    """Billed HCCs as evidence, flagged when the claim is eligible for risk adjustment.

    ``eligible_claims`` has each such claim once.
    """
    claims = eligible_claims.withColumn("_eligible", F.lit(1))
    billed = cwh.where(F.col("condition_type").isin("billing_diagnosis", "discharge_diagnosis"))
    j = billed.join(claims, [*MEMBER, "claim_id"], "left")
    return j.select(*MEMBER, "claim_id", "recorded_date", "model_version", "hcc_code",
                    "hcc_description", F.lit("prior coding history").alias("reason"),
                    F.lit("coded").alias("hcc_type"), F.lit("payer").alias("hcc_source"),
                    F.lit(0).alias("suspect_hcc_flag"),
                    F.coalesce("_eligible", F.lit(0)).alias("eligible_claim_flag")).distinct()


def suspect_hcc_evidence(list_all: DataFrame, external: DataFrame | None = None) -> DataFrame:
    """Every suspect except coding history, billed or not; external rows appended as given."""
    rows = list_all.where(F.col("reason") != "Prior coding history").select(
        *MEMBER, F.lit(None).cast("string").alias("claim_id"),
        F.col("suspect_date").alias("recorded_date"), "model_version", "hcc_code",
        "hcc_description", "reason", F.lit("suspect").alias("hcc_type"),
        F.lit("payer").alias("hcc_source"), F.lit(1).alias("suspect_hcc_flag"),
        F.lit(1).alias("eligible_claim_flag")).distinct()
    if external is not None:
        rows = rows.unionByName(external.select(*EVIDENCE_COLUMNS))
    return rows


def category_facts(hcc_catalog: DataFrame, chronic: DataFrame) -> DataFrame:
    """One row per version and category: is it chronic, and its rank in each of its hierarchy groups."""
    entry = lambda h: F.struct(h["hcc_hierarchy_group"].alias("hcc_hierarchy_group"),
                               F.coalesce(h["hcc_hierarchy_group_rank"], F.lit(1)).alias("hcc_hierarchy_group_rank"))
    groups = hcc_catalog.dropDuplicates(["model_version", "hcc_code"]).select(
        "model_version", "hcc_code", F.array_distinct(F.transform("hierarchy", entry)).alias("groups"))
    return groups.join(chronic.select("model_version", "hcc_code", F.col("chronic_flag").alias("hcc_chronic_flag")), ["model_version", "hcc_code"], "full_outer")


def member_year_facts(demographic: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """One row per member and collection year: is it eligible, and its latest model code in each version."""
    year = (F.col("payment_year") - 1).cast("int").alias("collection_year")
    codes = demographic.groupBy(*MEMBER, year, "model_version").agg(F.max_by("risk_model_code", "collection_end_date").alias("code"))
    both = codes.unionByName(beneficiaries.withColumn("eligible", F.lit(1)), allowMissingColumns=True)
    named = F.when(F.col("model_version").isNotNull(), F.struct("model_version", "code"))
    return both.groupBy(*MEMBER, "collection_year").agg(F.max("eligible").alias("eligible"), F.map_from_entries(F.collect_list(named)).alias("codes"))


def recapture_evidence(evidence: DataFrame, categories: DataFrame, member_years: DataFrame, medical_claim: DataFrame) -> DataFrame:
    """Evidence with its year, hierarchy group, chronic flag, model code, provider and whether its member is eligible.

    ``categories`` and ``member_years`` are ``category_facts`` and ``member_year_facts``. A category in several
    hierarchy groups has a row for each, and so has a claim for each provider of its lines. Evidence can be
    recaptured if its category is chronic and its claim counts for risk adjustment. Version 24 ends with 2024.
    """
    year = F.year("recorded_date").cast("int")
    rows = evidence.where(F.col("hcc_code").isNotNull()).withColumn("collection_year", year).where((F.col("model_version") != V24) | (year < 2025) | year.isNull())
    providers = medical_claim.select(*MEMBER, "claim_id", "rendering_npi").repartition(*MEMBER, "claim_id").distinct()  # also of lines without one
    rows = (rows.join(categories, ["model_version", "hcc_code"], "left").join(member_years, [*MEMBER, "collection_year"], "left")
            .join(providers, [*MEMBER, "claim_id"], "left"))
    ungrouped = F.array(F.struct(F.lit(NO_HIERARCHY).alias("hcc_hierarchy_group"), F.lit(1).alias("hcc_hierarchy_group_rank")))
    groups = F.when(F.size("groups") > 0, F.col("groups")).otherwise(ungrouped)
    rows = rows.withColumn("group", F.explode(groups))
    counts = F.coalesce((F.col("hcc_chronic_flag") == 1) & (F.col("eligible_claim_flag") == 1), F.lit(False))
    return rows.select(
        *MEMBER, "collection_year", "recorded_date", "model_version", "claim_id", "hcc_code", "hcc_description", "hcc_chronic_flag", "group.*",
        F.try_element_at("codes", F.col("model_version")).alias("risk_model_code"), F.coalesce("eligible", F.lit(0)).alias("eligible_bene_flag"),
        "eligible_claim_flag", "rendering_npi", "suspect_hcc_flag", "reason", counts.cast("int").alias("recapturable_flag"), "hcc_type", "hcc_source")


def recapturable_hccs(evidence: DataFrame) -> DataFrame:
    """Recapturable rows, flagged when a better rank of the group was documented that year.

    The best rank per group is an aggregation (combined map-side, so a
    member with a huge share of the evidence is reduced before the shuffle)
    joined back on its key; a null payer never matches, so such rows are
    flagged.
    """
    keys = [*MEMBER, "collection_year", "model_version", "hcc_hierarchy_group",
            "suspect_hcc_flag", "hcc_chronic_flag"]
    rows = evidence.where(F.col("recapturable_flag") == 1)
    best = rows.groupBy(*keys).agg(F.min("hcc_hierarchy_group_rank").alias("_best"))
    j = rows.join(best, keys, "left")
    flagged = F.when(F.col("hcc_hierarchy_group_rank") == F.col("_best"), 0).otherwise(1)
    return j.select(*rows.columns, flagged.alias("filtered_by_hierarchy_flag"))


GAP_COLUMNS = [*MEMBER, "collection_year", "model_version", "hcc_code", "hcc_hierarchy_group",
               "hcc_hierarchy_group_rank", "suspect_hcc_flag", "recapturable_flag", "hcc_type",
               "hcc_source", "eligible_bene_flag", "risk_model_code"]


def expected_gaps(recapturable: DataFrame) -> DataFrame:
    """Coded HCCs expected again next year; suspects expected in their own year."""
    kept = recapturable.where(F.col("filtered_by_hierarchy_flag") == 0)
    year = (F.when(F.col("hcc_type") == "coded", F.col("collection_year") + 1)
            .otherwise(F.col("collection_year"))).cast("int")
    return (kept.where(F.col("hcc_type").isin("coded", "suspect"))
            .withColumn("collection_year", year).select(*GAP_COLUMNS).distinct())


def classified_gaps(recapturable: DataFrame, gaps: DataFrame) -> DataFrame:
    """Say of each expected gap how the year's documented categories bear on it.

    All of a member's categories of one year and model version are gathered into one
    row: a few hundred at most, however many claims stand behind them. Each expected
    category then looks into that list for itself and for the best-ranked
    category of its hierarchy group. A better one closes it from above; else it is closed if it
    was documented itself, closed from below by a worse one, or open. Documented
    categories that nothing expected are new. Without a payer, records cannot be
    matched, and each stands for itself.
    """
    scope = [*MEMBER, "collection_year", "model_version"]
    record = F.struct(*[c for c in GAP_COLUMNS if c not in scope])
    documented = recapturable.where((F.col("filtered_by_hierarchy_flag") == 0) & F.col("hcc_type").isin("coded", "captured"))
    years = (documented.select(*scope, record.alias("found"), F.lit(None).cast(gaps.select(record).schema[0].dataType).alias("due"))
             .unionByName(gaps.select(*scope, record.alias("due")), allowMissingColumns=True)
             .groupBy(*scope).agg(F.collect_set("found").alias("found"), F.collect_set("due").alias("due"))
             .withColumn("matched", F.when(F.col("payer").isNotNull(), F.col("found")).otherwise(F.slice("found", 1, 0))))

    due = years.select(*scope, "matched", F.explode("due").alias("gap"))
    rivals = F.filter("matched", lambda x: (x["hcc_hierarchy_group"] == F.col("gap.hcc_hierarchy_group"))
                      & (x["hcc_hierarchy_group"] != NO_HIERARCHY) & x["hcc_hierarchy_group_rank"].isNotNull())
    best = F.array_min(F.transform(rivals, lambda x: F.struct(x["hcc_hierarchy_group_rank"], x["hcc_code"])))
    itself = F.filter("matched", lambda x: x["hcc_code"] == F.col("gap.hcc_code"))
    judged = due.select(*scope, "gap", best.alias("best"), F.explode_outer(itself).alias("closing"))
    rank = F.col("gap.hcc_hierarchy_group_rank")
    status = (F.when(rank > F.col("best.hcc_hierarchy_group_rank"), CLOSED_HIGHER).when(F.col("closing").isNotNull(), "closed")
              .when(rank < F.col("best.hcc_hierarchy_group_rank"), CLOSED_LOWER).otherwise("open"))

    expected = F.col("due.hcc_code")
    surprising = F.filter("found", lambda x: F.col("payer").isNull() | ~F.array_contains(expected, x["hcc_code"]))
    new = years.select(*scope, F.explode(surprising).alias("closing"))
    rows = judged.withColumn("gap_status", status).unionByName(new.withColumn("gap_status", F.lit("new")), allowMissingColumns=True)

    # what the documented record lacks, such as a model code, comes from the expected one
    return rows.select(
        *scope, *[F.coalesce(f"closing.{c}", f"gap.{c}").alias(c) for c in GAP_COLUMNS if c not in [*scope, "suspect_hcc_flag"]],
        F.greatest(F.coalesce("closing.suspect_hcc_flag", F.lit(0)), F.coalesce("gap.suspect_hcc_flag", F.lit(0))).alias("suspect_hcc_flag"),
        F.col("closing.hcc_code").alias("closing_hcc_code"), F.col("gap.hcc_code").alias("gap_hcc_code"),
        F.col("best.hcc_code").alias("best_current_year_hcc_code"), "gap_status").distinct()


def resolve_gaps(classified: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """One gap per eligible member, category, version and payment year, marked if a better category of its group has one.

    A category can have several, for it may stand in two hierarchy groups, or be both billed and suspected. Billed
    ones count before captured ones and suspects last. Then a closed gap counts before an open one, as
    one group is enough to close it, and then the group in which the category ranks best.
    """
    scope = [*MEMBER, "payment_year", "model_version"]
    eligible = beneficiaries.select(*MEMBER, (F.col("collection_year") + 1).cast("int").alias("payment_year")).distinct()
    rows = classified.withColumn("payment_year", (F.col("collection_year") + 1).cast("int")).where((F.col("model_version") != V24) | (F.col("payment_year") < 2026))
    kept = ["closing_hcc_code", "gap_hcc_code", "best_current_year_hcc_code", "risk_model_code", "recapturable_flag", "hcc_type", "hcc_source", "gap_status",
            "hcc_hierarchy_group", "hcc_hierarchy_group_rank", "suspect_hcc_flag"]
    order = F.struct(F.when(F.col("hcc_type") == "coded", 0).when(F.col("hcc_type") == "captured", 1).otherwise(2), "suspect_hcc_flag", ~F.col("gap_status").startswith("closed"),
                     "hcc_hierarchy_group_rank", "hcc_hierarchy_group", "gap_status", "hcc_source", *[F.coalesce(c, F.lit("")) for c in kept[:3]])
    one = rows.groupBy(*scope, "hcc_code").agg(F.min_by(F.struct(*kept), order).alias("gap"))
    years = one.groupBy(*scope).agg(F.collect_list(F.struct("hcc_code", "gap.*")).alias("gaps")).join(eligible, [*MEMBER, "payment_year"], "left_semi")
    each = years.withColumn("gap", F.explode("gaps"))
    better = F.exists("gaps", lambda x: (x["hcc_hierarchy_group"] == F.col("gap.hcc_hierarchy_group")) & (x["hcc_hierarchy_group_rank"] < F.col("gap.hcc_hierarchy_group_rank")))
    return each.select(*scope, "gap.*", better.cast("int").alias("filtered_by_hierarchy_flag"))


GAP_STATUS_OUTPUT = [*MEMBER, "hcc_code", "closing_hcc_code", "gap_hcc_code",
                     "best_current_year_hcc_code", "risk_model_code", "model_version",
                     "payment_year", "recapturable_flag", "hcc_type", "hcc_source", "gap_status",
                     "suspect_hcc_flag"]


def gap_status(resolved: DataFrame) -> DataFrame:
    """The gaps that no better category of their group stands for."""
    return resolved.where(F.col("filtered_by_hierarchy_flag") == 0).select(*GAP_STATUS_OUTPUT)


HCC_STATUS_OUTPUT = [*MEMBER, "payment_year", "recorded_date", "claim_id", "rendering_npi",
                     "model_version", "hcc_code", "hcc_description", "hcc_hierarchy_group",
                     "hcc_hierarchy_group_rank", "suspect_hcc_flag", "reason",
                     "risk_model_code", "hcc_type", "hcc_source", "gap_status",
                     "hcc_chronic_flag", "recapturable_flag", "eligible_claim_flag",
                     "eligible_bene_flag", "filtered_by_hierarchy_flag"]


def hcc_status(evidence: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every evidence row of eligible members with the state of its gap.

    Evidence belongs to the payment year after it was recorded. A billed category that is still open is
    a gap of the year after that, when it should have been billed again. Rows without a gap are marked as superseded if
    a better category of the group was found in their year. The model code is that of the member's latest evidence before
    the payment year. ``resolved`` are the gaps of ``resolve_gaps``.
    """
    scope = [*MEMBER, "model_version"]
    rows = evidence.where(F.col("eligible_bene_flag") == 1)
    rank = F.when(F.col("recapturable_flag") == 1, F.col("hcc_hierarchy_group_rank"))
    found = rows.groupBy(*scope, "collection_year", "hcc_hierarchy_group", "suspect_hcc_flag").agg(
        F.min(rank).alias("best"), F.max(F.struct("recorded_date", "risk_model_code")).alias("latest"))
    year = F.struct("collection_year", "hcc_hierarchy_group", "suspect_hcc_flag", "best", "latest")
    gap = F.struct("hcc_code", "payment_year", "gap_status", "suspect_hcc_flag", "filtered_by_hierarchy_flag")
    members = (found.select(*scope, year.alias("year")).unionByName(resolved.select(*scope, gap.alias("gap")), allowMissingColumns=True)
               .groupBy(*scope).agg(F.collect_list("year").alias("years"), F.collect_list("gap").alias("gaps")))

    met = F.filter("gaps", lambda g: (g["hcc_code"] == F.col("hcc_code")) & (
        g["payment_year"] == F.col("collection_year") + F.when((g["gap_status"] == "open") & (F.col("hcc_type") == "coded"), 2).otherwise(1)))
    rows = rows.join(members, scope).withColumn("gap", F.explode_outer(met))
    rows = rows.withColumn("payment_year", F.coalesce("gap.payment_year", F.col("collection_year") + 1).cast("int"))
    surpassed = F.exists("years", lambda y: (y["collection_year"] == F.col("collection_year")) & (y["hcc_hierarchy_group"] == F.col("hcc_hierarchy_group"))
                         & (y["suspect_hcc_flag"] == F.col("suspect_hcc_flag")) & (y["best"] < F.col("hcc_hierarchy_group_rank")))
    before = F.filter("years", lambda y: y["collection_year"] < F.col("payment_year"))
    answers = {
        "suspect_hcc_flag": F.coalesce("gap.suspect_hcc_flag", "suspect_hcc_flag"),
        "gap_status": F.coalesce("gap.gap_status", F.lit(INELIGIBLE)),
        "filtered_by_hierarchy_flag": F.coalesce("gap.filtered_by_hierarchy_flag", (surpassed & (F.col("recapturable_flag") == 1)).cast("int"), F.lit(0)),
        "risk_model_code": F.array_max(F.transform(before, lambda y: y["latest"]))["risk_model_code"],
    }
    return rows.select(*[answers[c].alias(c) if c in answers else c for c in HCC_STATUS_OUTPUT])


RATE = "decimal(28,6)"


def _rate(closed, total):
    return F.try_divide(F.col(closed).cast(RATE), F.col(total).cast(RATE)).cast(SCORE)


def recapture_rates_monthly(status: DataFrame) -> DataFrame:
    """Closed, open and total gaps and rate per payer, source and payment month."""
    rows = status.where(~F.col("gap_status").isin(INELIGIBLE, "new")
                        & F.col("hcc_type").isin("captured", "coded")
                        & (F.col("recapturable_flag") == 1)
                        & (F.col("filtered_by_hierarchy_flag") == 0))
    rows = rows.withColumn("payment_year_month",
                           F.make_date("payment_year", F.month("recorded_date"), F.lit(1)))
    # Earliest evidence per member, year, version and HCC, as an aggregation
    # (combined map-side) instead of a window over a possibly huge member.
    order = F.struct(F.col("recorded_date").isNull(), F.col("recorded_date"),
                     F.col("gap_status").isNull(), F.col("gap_status"),
                     F.col("suspect_hcc_flag").isNull(), F.col("suspect_hcc_flag"))
    pick = F.struct("payment_year_month", "gap_status", "suspect_hcc_flag")
    first = (rows.groupBy(*MEMBER, "payment_year", "model_version", "hcc_code")
             .agg(F.min_by(pick, order).alias("_e"))
             .select(*MEMBER, "payment_year", F.col("_e.payment_year_month").alias(
                 "payment_year_month"), F.col("_e.gap_status").alias("gap_status"),
                 F.col("_e.suspect_hcc_flag").alias("suspect_hcc_flag")))
    closed = F.when(F.lower("gap_status").contains("closed"), 1).otherwise(0)
    opened = F.when(F.col("gap_status") == "open", 1).otherwise(0)
    no_sus = F.col("suspect_hcc_flag") == 0
    g = first.groupBy("payer", "data_source", "payment_year", "payment_year_month").agg(
        F.sum(closed).alias("closed_hccs"), F.sum(opened).alias("open_hccs"),
        F.count(F.lit(1)).alias("total_hccs"),
        F.sum(F.when(no_sus, closed)).alias("no_suspects_closed_hccs"),
        F.sum(F.when(no_sus, opened)).alias("no_suspects_open_hccs"),
        F.sum(F.when(no_sus, 1)).alias("no_suspects_total_hccs"))
    return g.select(
        "payer", "data_source", "payment_year", "payment_year_month",
        F.col("no_suspects_closed_hccs").cast("long").alias("no_suspects_closed_hccs"),
        F.col("no_suspects_open_hccs").cast("long").alias("no_suspects_open_hccs"),
        F.col("no_suspects_total_hccs").cast("long").alias("no_suspects_total_hccs"),
        _rate("no_suspects_closed_hccs", "no_suspects_total_hccs")
        .alias("no_suspects_recapture_rate"),
        F.col("closed_hccs").cast("long").alias("closed_hccs"),
        F.col("open_hccs").cast("long").alias("open_hccs"),
        F.col("total_hccs").cast("long").alias("total_hccs"),
        _rate("closed_hccs", "total_hccs").alias("recapture_rate"))


def recapture_rates(monthly: DataFrame) -> DataFrame:
    """Annual counts and rates per payer, source and payment year."""
    cols = ["no_suspects_closed_hccs", "no_suspects_open_hccs", "no_suspects_total_hccs",
            "closed_hccs", "open_hccs", "total_hccs"]
    g = monthly.groupBy("payer", "data_source", "payment_year").agg(
        *[F.sum(c).cast("long").alias(c) for c in cols])
    return g.select("payer", "data_source", "payment_year", "no_suspects_closed_hccs",
                    "no_suspects_open_hccs", "no_suspects_total_hccs",
                    _rate("no_suspects_closed_hccs", "no_suspects_total_hccs")
                    .alias("no_suspects_recapture_rate"),
                    "closed_hccs", "open_hccs", "total_hccs",
                    _rate("closed_hccs", "total_hccs").alias("recapture_rate"))


def recapture_rates_ytd(monthly: DataFrame) -> DataFrame:
    """Running closed and open counts; the rate divides by the whole year's total."""
    key = ["payer", "data_source", "payment_year"]
    run = Window.partitionBy(*key).orderBy("payment_year_month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    year = Window.partitionBy(*key)
    out = (monthly
           .withColumn("ytd_closed_hccs", F.sum("closed_hccs").over(run))
           .withColumn("ytd_open_hccs", F.sum("open_hccs").over(run))
           .withColumn("yearly_total_hccs", F.sum("total_hccs").over(year)))
    return out.select(
        *key, "payment_year_month",
        F.col("closed_hccs").alias("monthly_closed_hccs"),
        F.col("open_hccs").alias("monthly_open_hccs"),
        F.col("total_hccs").alias("monthly_total_hccs"),
        F.col("recapture_rate").alias("monthly_recapture_rate"),
        F.col("ytd_closed_hccs").cast("long").alias("ytd_closed_hccs"),
        F.col("ytd_open_hccs").cast("long").alias("ytd_open_hccs"),
        F.col("yearly_total_hccs").cast("long").alias("yearly_total_hccs"),
        _rate("ytd_closed_hccs", "yearly_total_hccs").alias("ytd_recapture_rate"))


def open_gaps_by_npi(status: DataFrame) -> DataFrame:
    """Open gaps per rendering provider: the providers whose claims opened them."""
    rows = status.where((F.col("gap_status") == "open") & (F.col("recapturable_flag") == 1)
                        & (F.col("filtered_by_hierarchy_flag") == 0))
    return rows.groupBy("rendering_npi", "payer", "data_source", "payment_year").agg(
        F.countDistinct(F.struct(*MEMBER, "model_version", "hcc_code")).alias("open_gaps"),
        F.countDistinct(F.struct(*MEMBER)).alias("members"))
