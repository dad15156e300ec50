"""Eligible claims, diagnoses and condition categories (HCCs).

Scoring needs only the first date each member's diagnoses reach each HCC in
a year: an HCC held at that date is held at every later cutoff of the year.
So claim lines are reduced to ``(member, payment year, version, HCC) ->
first date`` with map-side combining before anything is expanded to monthly
cutoffs, and each member-year's HCCs travel as one small array. The
heart-failure rule and the hierarchy then run per cutoff as array
expressions on a single row, against a per-version exclusion map joined by
broadcast. A member holding a tenth of all claims is still one row per
version and cutoff, so hot members cause no skew after the first
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MEMBER
from ..sources.value_sets import (
    HEART_FAILURE_HCC, HEART_FAILURE_SUPPORT, INPATIENT_BILL_PREFIXES,
    OUTPATIENT_BILL_PREFIXES, V24, V28,
)

LINE_COLUMNS = ["claim_id", "claim_line_number", "person_id", "payer", "data_source",
                "claim_type", "service_date", "collection_year"]


def carry_forward(df: DataFrame, year_col: str) -> DataFrame:
    """Add a copy of the latest year's rows for the following year only."""
    latest = F.broadcast(df.agg(F.max(year_col).alias("_latest")))
    ahead = (df.join(latest, F.col(year_col) == F.col("_latest"))
             .drop("_latest").withColumn(year_col, (F.col(year_col) + 1).cast("int")))
    return df.unionByName(ahead)


def cpt_by_year(code_lists: DataFrame) -> DataFrame:
    """Procedure codes whose diagnoses count, by collection year.

    The list's ``payment_year`` is the collection year; rows without a year
    are ignored, and the latest year's codes also serve the next year.
    """
    base = (code_lists.where((F.col("list_name") == "cpt_hcpcs") & F.col("payment_year").isNotNull())
            .select(F.col("payment_year").cast("int").alias("collection_year"),
                    F.col("code").alias("hcpcs_code"))
            .distinct())
    return carry_forward(base, "collection_year").distinct()


def in_service_year(year: int):
    """Lines whose service date falls in ``year``, as a predicate Parquet can push down.

    Written as ranges on the two date columns (rather than ``year(...)``), so
    row groups outside the year are skipped by their min/max statistics.
    """
    lo = F.lit(f"{year}-01-01").cast("date")
    hi = F.lit(f"{year}-12-31").cast("date")
    end, start = F.col("claim_end_date"), F.col("claim_start_date")
    return (((end >= lo) & (end <= hi))
            | (end.isNull() & (start >= lo) & (start <= hi)))


def eligible_claim_lines(medical_claim: DataFrame, cpt: DataFrame, periods: DataFrame,
                         distinct: bool = True, collection_year: int | None = None,
                         also: tuple[str, ...] = ()) -> DataFrame:
    """Claim lines whose diagnoses may count for risk scoring.

    Professional lines need an eligible procedure code; institutional lines
    are inpatient by bill type, or outpatient by bill type plus procedure
    code. ``cpt`` and ``periods`` are small and broadcast. With
    ``collection_year`` only that year's lines are read. ``also`` names more
    columns of the claim table to keep.

    Hardly any line is a copy, so lines are dealt out by claim before copies are dropped: a
    task then holds the lines of its own claims, not of all that it reads, and diagnoses can join where they lie.
    """
    years = F.broadcast(periods.select("collection_year").distinct())
    sd = F.coalesce("claim_end_date", "claim_start_date")
    if collection_year is not None:
        medical_claim = medical_claim.where(in_service_year(collection_year))
    lines = (medical_claim
             .select("claim_id", "claim_line_number", "person_id", "payer", "data_source",
                     "claim_type", "bill_type_code", "hcpcs_code",
                     sd.alias("service_date"), *also)
             .withColumn("collection_year", F.year("service_date").cast("int"))
             .join(years, "collection_year", "left_semi"))
    listed = cpt.withColumn("_listed", F.lit(True))
    lines = lines.join(listed, ["collection_year", "hcpcs_code"], "left")
    on_list = F.coalesce(F.col("_listed"), F.lit(False))
    prefix = F.substring("bill_type_code", 1, 2)
    institutional = F.col("claim_type") == "institutional"
    keep = (((F.col("claim_type") == "professional") & on_list)
            | (institutional & prefix.isin(*INPATIENT_BILL_PREFIXES))
            | (institutional & prefix.isin(*OUTPATIENT_BILL_PREFIXES) & on_list))
    out = lines.where(F.coalesce(keep, F.lit(False))).select(*LINE_COLUMNS, *also)
    return out.repartition(*MEMBER, "claim_id").distinct() if distinct else out


def icd_diagnoses(conditions: DataFrame) -> DataFrame:
    """Claim diagnoses coded exactly ``icd-10-cm`` with a code."""
    return (conditions
            .where((F.col("code_system") == "icd-10-cm") & F.col("normalized_code").isNotNull()
                   & F.col("claim_id").isNotNull())
            .select(*MEMBER, "claim_id", F.col("normalized_code").alias("diagnosis_code")))


def eligible_diagnoses(lines: DataFrame, conditions: DataFrame, distinct: bool = True) -> DataFrame:
    """ICD-10-CM diagnoses on eligible lines, dated by the line; copies of lines do no harm.

    To drop copies, the lines and codes of a claim, a few of each, are gathered on one row. A task then holds claims, and
    not all pairs of their lines and codes. A null payer matches nothing.
    """
    claim = [*MEMBER, "claim_id"]
    lines = lines.select(*claim, F.struct("claim_line_number", "service_date", "collection_year").alias("line"))
    diagnoses = icd_diagnoses(conditions)
    if not distinct:
        return lines.join(diagnoses, claim).select(*claim, "line.claim_line_number", "diagnosis_code", "line.service_date", "line.collection_year")
    claims = (lines.unionByName(diagnoses, allowMissingColumns=True).dropna(subset=claim).repartition(*claim)
              .groupBy(*claim).agg(F.collect_set("line").alias("lines"), F.collect_set("diagnosis_code").alias("codes")))
    pairs = claims.where((F.size("lines") > 0) & (F.size("codes") > 0)).withColumn("line", F.explode("lines")).withColumn("diagnosis_code", F.explode("codes"))
    return pairs.select(*claim, "line.claim_line_number", "diagnosis_code", "line.service_date", "line.collection_year")


def eligible_claims(lines: DataFrame, conditions: DataFrame) -> DataFrame:
    """Claims that have both an eligible line and an ICD-10-CM diagnosis, without pairing the two.

    Both sides are reduced to claims before they are moved. A null payer matches nothing.
    """
    claim = [*MEMBER, "claim_id"]
    sides = lines.select(*claim, F.lit(1).alias("sides")).unionByName(icd_diagnoses(conditions).select(*claim, F.lit(2).alias("sides")))
    return sides.dropna(subset=claim).groupBy(*claim).agg(F.bit_or("sides").alias("sides")).where("sides = 3").drop("sides")


def diagnoses_by_cutoff(diagnoses: DataFrame, periods: DataFrame) -> DataFrame:
    """Each eligible diagnosis at every cutoff of its year on or after its date."""
    cut = F.broadcast(periods.select(
        F.col("collection_year").alias("_cy"), "payment_year", "collection_start_date",
        "collection_end_date"))
    joined = diagnoses.join(cut, (F.col("collection_year") == F.col("_cy"))
                            & (F.col("collection_end_date") >= F.col("service_date")))
    return joined.select(*MEMBER, "claim_id", "claim_line_number", "diagnosis_code",
                         "service_date", "payment_year", "collection_start_date",
                         "collection_end_date")


def hcc_map(icd_hcc_map: DataFrame) -> DataFrame:
    """``(payment_year, diagnosis_code) -> (model_version, hcc_code)`` pairs.

    Only mappings whose version flag is ``Yes`` and whose HCC is not null;
    the latest map year also serves the next year.
    """
    v24 = icd_hcc_map.where((F.col("hcc_v24_flag") == "Yes") & F.col("hcc_v24").isNotNull()) \
        .select("payment_year", "diagnosis_code", F.lit(V24).alias("model_version"),
                F.col("hcc_v24").alias("hcc_code"))
    v28 = icd_hcc_map.where((F.col("hcc_v28_flag") == "Yes") & F.col("hcc_v28").isNotNull()) \
        .select("payment_year", "diagnosis_code", F.lit(V28).alias("model_version"),
                F.col("hcc_v28").alias("hcc_code"))
    years = icd_hcc_map.select("payment_year").distinct()
    latest = F.broadcast(years.agg(F.max("payment_year").alias("_latest")))
    pairs = v24.unionByName(v28)
    ahead = (pairs.join(latest, F.col("payment_year") == F.col("_latest")).drop("_latest")
             .withColumn("payment_year", (F.col("payment_year") + 1).cast("int")))
    return pairs.unionByName(ahead).distinct()


def known_codes(icd_hcc_map: DataFrame) -> DataFrame:
    """Every ``(payment_year, diagnosis_code)`` the map knows, with carry-forward."""
    base = icd_hcc_map.select("payment_year", "diagnosis_code").distinct()
    return carry_forward(base, "payment_year").distinct()


def claim_dates(lines: DataFrame) -> DataFrame:
    """Earliest eligible service date per member, claim and collection year.

    A diagnosis on a claim attaches to every eligible line of it, so only the
    earliest line date per year can be a first date.
    """
    return (lines.groupBy(*MEMBER, "claim_id", "collection_year")
            .agg(F.min("service_date").alias("service_date")))


def hcc_first_dates(lines: DataFrame, conditions: DataFrame, hmap: DataFrame) -> DataFrame:
    """First service date per member, payment year, version and HCC.

    Most diagnoses belong to no HCC in any year and are dropped before anything is moved.
    """
    known = F.broadcast(hmap.select("diagnosis_code").distinct())
    of_hccs = icd_diagnoses(conditions).join(known, "diagnosis_code", "left_semi")
    diags = claim_dates(lines).join(of_hccs, [*MEMBER, "claim_id"])
    coded = diags.select(*MEMBER, "diagnosis_code", "service_date",
                         (F.col("collection_year") + 1).cast("int").alias("payment_year"))
    mapped = coded.join(hmap, ["payment_year", "diagnosis_code"])
    return (mapped.groupBy(*MEMBER, "payment_year", "model_version", "hcc_code")
            .agg(F.min("service_date").alias("first_date")))


def member_year_hccs(firsts: DataFrame) -> DataFrame:
    """One row per member, payment year and version with its HCCs and first dates."""
    return (firsts.groupBy(*MEMBER, "payment_year", "model_version")
            .agg(F.collect_list(F.struct("first_date", "hcc_code")).alias("hcc_firsts")))


def exclusion_maps(hcc_catalog: DataFrame) -> DataFrame:
    """One row per version: ``hcc_code -> hccs_to_exclude`` as a map."""
    cat = hcc_catalog.dropDuplicates(["model_version", "hcc_code"])
    return cat.groupBy("model_version").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "hcc_code", F.coalesce("hccs_to_exclude", F.array().cast("array<string>"))
        ))).alias("excludes"))


_SUPPORT = ", ".join(f"'{c}'" for c in HEART_FAILURE_SUPPORT)

HELD_AT_CUTOFF = "transform(filter(hcc_firsts, x -> x.first_date <= collection_end_date), x -> x.hcc_code)"

HEART_FAILURE_RULE = (
    f"CASE WHEN model_version = '{V28}' AND array_contains(held, '{HEART_FAILURE_HCC}') "
    f"AND NOT arrays_overlap(held, array({_SUPPORT})) "
    f"THEN array_remove(held, '{HEART_FAILURE_HCC}') ELSE held END"
)

# Each held HCC becomes the numerically smallest held HCC that excludes it.
HIERARCHY_RULE = (
    "array_distinct(transform(hccs_raw, h -> coalesce(array_min(transform("
    "filter(hccs_raw, c -> array_contains(coalesce(try_element_at(excludes, c), "
    "cast(array() AS array<string>)), h)), "
    "c -> named_struct('n', try_cast(c AS INT), 'c', c))).c, h)))"
)


def hcc_sets(rows: DataFrame, excludes: DataFrame) -> DataFrame:
    """HCCs held at each row's cutoff, before (``hccs_raw``) and after the hierarchy.

    ``rows`` carries ``model_version``, ``collection_end_date`` and
    ``hcc_firsts``. The per-version exclusion map is two rows and is
    broadcast. It is large, so only rows with several HCCs get a copy: a single one excludes nothing else.
    """
    of_version = excludes.withColumnRenamed("model_version", "_version")
    with_map = rows.join(of_version, (F.col("model_version") == F.col("_version")) & (F.size("hcc_firsts") > 1), "left")
    return (with_map
            .withColumn("held", F.expr(HELD_AT_CUTOFF))
            .withColumn("hccs_raw", F.expr(HEART_FAILURE_RULE))
            .withColumn("hccs", F.expr(HIERARCHY_RULE))
            .drop("held", "excludes", "_version"))


def hcc_sets_by_cutoff(year_hccs: DataFrame, periods: DataFrame, excludes: DataFrame) -> DataFrame:
    """HCC sets for every member, version and cutoff at which something is held."""
    cut = F.broadcast(periods.select("payment_year", "collection_start_date",
                                     "collection_end_date"))
    first = F.expr("array_min(transform(hcc_firsts, x -> x.first_date))")
    rows = year_hccs.join(cut, "payment_year").where(F.col("collection_end_date") >= first)
    return hcc_sets(rows, excludes)


def _explode(sets: DataFrame, column: str) -> DataFrame:
    return sets.select(*MEMBER, "model_version", F.explode(column).alias("hcc_code"),
                       "payment_year", "collection_start_date", "collection_end_date")


def member_hccs_by_cutoff(sets: DataFrame) -> DataFrame:
    """One row per member, version, HCC and cutoff before the hierarchy."""
    return _explode(sets, "hccs_raw")


def hierarchical_hccs(sets: DataFrame) -> DataFrame:
    """One row per member, version, HCC and cutoff after the hierarchy."""
    return _explode(sets, "hccs")
