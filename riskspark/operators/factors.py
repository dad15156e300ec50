"""Risk factors: demographic, disease, interaction and count coefficients.

Every coefficient family is a broadcast equi-join against a slice of the
coefficient table. ``or`` conditions in the matching rules become derived
key columns: parts a rule does not use are set to ``'*'`` on both sides,
parts it uses are compared as they are, so a null part still fails to match
(null never equals null). All families start from one *scored row* per
member, version and state, which carries the member's HCC set as an array;
pairs and counts are array expressions on that row, not self-joins. Rows of a single cutoff
serve as well as states (see ``members``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MEMBER, coefficient, risk_model_code
from ..sources.value_sets import AGED_AGE_GROUPS, V24
from .diagnoses import hcc_sets
from .members import at_each_cutoff, kept_cutoffs, with_cutoffs


def _any():
    """The wildcard placed in key parts a matching rule does not use."""
    return F.lit("*")


DEMO_KEYS = ["_branch", "_status", "_gender", "_age", "_medicaid", "_dual", "_orec", "_inst"]
SEG_PARTS = ["_seg_status", "_seg_inst", "_seg_medicaid", "_seg_dual", "_seg_orec"]
SEGMENT_KEYS = ["model_version", *SEG_PARTS]
DEFAULT_FLAGS = ["enrollment_status_default", "medicaid_dual_status_default", "orec_default",
                 "institutional_status_default"]

DEMOGRAPHIC_OUTPUT = [
    *MEMBER, "payment_year", "collection_end_date", "model_version", "factor_type",
    "coefficient", "collection_start_date", "enrollment_status", "gender", "age_group",
    "medicaid_status", "dual_status", "orec", "originally_disabled", "institutional_status",
    "risk_model_code",
]


def _set(coef: DataFrame, name: str) -> DataFrame:
    return coef.where(F.col("factor_set") == name)


def _branch(status: Column, plan_segment: Column | None, snp: Column | None) -> Column:
    """Which demographic rule applies: NE, SNP, CONT or INS (null for none)."""
    if plan_segment is not None:
        return (F.when(plan_segment == "C-SNP", "SNP")
                .when(plan_segment.isNull() & (status == "New"), "NE")
                .when(plan_segment.isNull() & (status == "Continuing"), "CONT")
                .when(plan_segment.isNull() & (status == "Institutional"), "INS"))
    return (F.when((status == "New") & (F.coalesce(snp, F.lit(0)) != 1), "NE")
            .when((status == "New") & (snp == 1), "SNP")
            .when(status == "Continuing", "CONT")
            .when(status == "Institutional", "INS"))


def _demographic_keys(status, gender, age, medicaid, dual, orec, inst, new_orec) -> list[Column]:
    """Key parts for a frame that already has ``_branch``; unused parts are ``'*'``."""
    branch = F.col("_branch")
    return [
        F.when(branch == "SNP", _any()).otherwise(status).alias("_status"),
        gender.alias("_gender"),
        age.alias("_age"),
        F.when(branch == "INS", _any()).otherwise(medicaid).alias("_medicaid"),
        F.when(branch == "CONT", dual).otherwise(_any()).alias("_dual"),
        F.when(branch == "CONT", orec).when(branch == "INS", _any()).otherwise(new_orec)
        .alias("_orec"),
        F.when(branch == "CONT", inst).otherwise(_any()).alias("_inst"),
    ]


def demographic_coefficients(coef: DataFrame) -> DataFrame:
    """Demographic rows with their branch key and model code."""
    c = _set(coef, "demographic").withColumn(
        "_branch", _branch(F.col("enrollment_status"), F.col("plan_segment"), None))
    keys = _demographic_keys(F.col("enrollment_status"), F.col("gender"), F.col("age_group"),
                             F.col("medicaid_status"), F.col("dual_status"), F.col("orec"),
                             F.col("institutional_status"), F.col("orec"))
    code = (F.when(F.col("plan_segment") == "C-SNP", "SNPNE")
            .when(F.col("enrollment_status") == "New", "E")
            .otherwise(risk_model_code("medicaid_status", "dual_status", "orec",
                                       "institutional_status")))
    return c.select("model_version", "factor_type", coefficient().alias("coefficient"),
                    code.alias("risk_model_code"), "_branch", *keys) \
        .where(F.col("_branch").isNotNull())


def demographic_rows(segments: DataFrame, demo_coef: DataFrame) -> DataFrame:
    """Demographic match per member, version and cutoff, keeping segment columns.

    ``demo_coef`` is ``demographic_coefficients(coef)``. Version 24 is not
    used from payment year 2026.
    """
    new_orec = F.when(F.col("originally_disabled") == "Yes", "Disabled").otherwise("Aged")
    members = segments.withColumn(
        "_branch", _branch(F.col("enrollment_status"), None, F.col("institutional_snp_flag")))
    keys = _demographic_keys(F.col("enrollment_status"), F.col("gender"), F.col("age_group"),
                             F.col("medicaid_status"), F.col("dual_status"), F.col("orec"),
                             F.col("institutional_status"), new_orec)
    members = members.select("*", *keys)
    matched = members.join(demo_coef, DEMO_KEYS)
    matched = matched.where(~((F.col("model_version") == V24) & (F.col("payment_year") >= 2026)))
    return matched.drop(*DEMO_KEYS)


def demographic_factors(demo: DataFrame) -> DataFrame:
    return at_each_cutoff(demo).select(*DEMOGRAPHIC_OUTPUT)


def _segment_keys(status="enrollment_status", inst="institutional_status",
                  medicaid="medicaid_status", dual="dual_status", orec="orec") -> list[Column]:
    institutional = F.col(inst) == "Yes"
    return [
        F.col(status).alias("_seg_status"),
        F.col(inst).alias("_seg_inst"),
        F.when(institutional, _any()).otherwise(F.col(medicaid)).alias("_seg_medicaid"),
        F.when(institutional, _any()).otherwise(F.col(dual)).alias("_seg_dual"),
        F.when(institutional, _any()).otherwise(F.col(orec)).alias("_seg_orec"),
    ]


BASE_COLUMNS = [*MEMBER, "payment_year", "collection_start_date", "collection_end_date",
                "model_version", "enrollment_status", "risk_model_code", *DEFAULT_FLAGS]


def rows_with_hccs(demo: DataFrame, year_hccs: DataFrame) -> DataFrame:
    """Demographic rows with the member's HCCs of the year and their first dates, not yet cut to the cutoff.

    ``year_hccs`` holds one row per member, payment year and version, so this
    is the only shuffle join between the member side and the claims side.
    Members without HCCs keep an empty list.
    """
    joined = demo.join(year_hccs, [*MEMBER, "payment_year", "model_version"], "left")
    return joined.withColumn(
        "hcc_firsts", F.coalesce("hcc_firsts",
                                 F.array().cast("array<struct<first_date:date,hcc_code:string>>")))


def scored_rows(demo: DataFrame, year_hccs: DataFrame, excludes: DataFrame) -> DataFrame:
    """Demographic rows with the member's HCC set at that version and cutoff."""
    return hcc_sets(rows_with_hccs(demo, year_hccs), excludes).drop("hcc_firsts")


def scored_states(demo: DataFrame, year_hccs: DataFrame, excludes: DataFrame) -> DataFrame:
    """Scored rows of every distinct state of a member, for all cutoffs.

    Most members look the same at most of a year's cutoffs: a state ends only where a new HCC is
    first held, in any version, so that both versions of a member share their states. The join puts a member's year
    in one place, where all its factors and scores can be worked out without another shuffle.
    """
    held = year_hccs.groupBy(*MEMBER, "payment_year").agg(F.collect_list(F.struct("model_version", "hcc_firsts")).alias("versions"))
    rows = demo.join(held, [*MEMBER, "payment_year"], "left")
    dates = F.expr("coalesce(array_distinct(flatten(versions.hcc_firsts).first_date), cast(array() AS array<date>))")
    known = lambda c: F.size(F.filter("dates", lambda d: d <= c))
    parts = F.transform(F.array_distinct(F.transform("cutoffs", known)), lambda n: F.filter("cutoffs", lambda c: known(c) == n))
    rows = rows.withColumn("dates", dates).withColumn("part", F.explode(F.when(F.size("dates") == 0, F.array("cutoffs")).otherwise(parts)))
    rows = with_cutoffs(rows, F.col("part"))
    firsts = F.expr("coalesce(get(filter(versions, v -> v.model_version = model_version), 0).hcc_firsts, cast(array() AS array<struct<first_date:date,hcc_code:string>>))")
    return hcc_sets(rows.withColumn("hcc_firsts", firsts).drop("versions", "dates", "part"), excludes).drop("hcc_firsts", "hccs_raw")


# -- one lookup for every non-demographic family ----------------------------------
#
# Each family's coefficient rows are laid out under one key: family, segment
# parts, a code (HCC, first HCC of a pair, or HCC count) and gender. Unused
# parts hold '*'. A scored row asks for the keys that apply to it as an
# array, which is exploded once and joined once against the lookup.

LOOKUP_KEYS = ["model_version", "family", "k_status", "k_inst", "k_medicaid", "k_dual",
               "k_orec", "k_code", "k_gender"]

def _lookup_slice(coef: DataFrame, factor_set: str, family: str, status, inst, medicaid, dual,
                  orec, code, gender) -> DataFrame:
    c = _set(coef, factor_set)
    return c.select(
        "model_version", F.lit(family).alias("family"),
        status.alias("k_status"), inst.alias("k_inst"), medicaid.alias("k_medicaid"),
        dual.alias("k_dual"), orec.alias("k_orec"), code.alias("k_code"),
        gender.alias("k_gender"),
        F.col("factor_type").alias("l_factor_type"), coefficient().alias("l_coefficient"),
        F.col("description").alias("l_description"), F.col("short_name").alias("l_short_name"),
        F.col("hcc_code").alias("l_hcc_code"), F.col("hcc_code_1").alias("l_hcc_code_1"),
        F.col("hcc_code_2").alias("l_hcc_code_2"),
        F.col("payment_hcc_count").alias("l_payment_hcc_count"))


def factor_lookup(coef: DataFrame) -> DataFrame:
    """All non-demographic coefficient rows under one join key."""
    seg = [c for c in _segment_keys()]
    st, inst, med, dual, orec = seg
    star = _any()
    parts = [
        _lookup_slice(coef, "disease", "disease", st, inst, med, dual, orec,
                      F.col("hcc_code"), star),
        _lookup_slice(coef, "disease_interaction", "disease_interaction", st, inst, med, dual,
                      orec, F.col("hcc_code_1"), star),
        _lookup_slice(coef, "payment_hcc_count", "payment_hcc_count", st, inst, med, dual, orec,
                      F.col("payment_hcc_count"), star),
        _lookup_slice(coef, "disabled_interaction", "disabled_interaction",
                      F.col("enrollment_status"), F.col("institutional_status"), star, star,
                      star, F.col("hcc_code"), star),
        _lookup_slice(coef, "enrollment_interaction", "originally_disabled",
                      F.col("enrollment_status"), F.col("institutional_status"),
                      F.col("medicaid_status"), F.col("dual_status"), star, star,
                      F.col("gender")),
        _lookup_slice(coef, "enrollment_interaction", "institutional_medicaid",
                      F.col("enrollment_status"), F.col("institutional_status"), star, star,
                      star, star, star),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _request(family, status, inst, medicaid, dual, orec, code, gender):
    return F.struct(F.lit(family).alias("family"), status.alias("k_status"),
                    inst.alias("k_inst"), medicaid.alias("k_medicaid"), dual.alias("k_dual"),
                    orec.alias("k_orec"), code.alias("k_code"), gender.alias("k_gender"))


def _requests(first: Column, h: Column, only: list[str] | None) -> Column:
    """The lookup keys one (scored row, held HCC) pair asks for, of the families ``only`` if given.

    Row-level requests (demographic, count, enrollment interactions) come
    with the row's first HCC, or alone when it holds none; per-HCC requests
    come with every HCC. Inapplicable entries are null and dropped after the
    explode. Only built-in expressions, so the whole step compiles.
    """
    star = _any()
    null = F.lit(None).cast("string")
    st, inst = F.col("enrollment_status"), F.col("institutional_status")
    is_inst = inst == "Yes"
    med = F.when(is_inst, star).otherwise(F.col("medicaid_status"))
    dual = F.when(is_inst, star).otherwise(F.col("dual_status"))
    orec = F.when(is_inst, star).otherwise(F.col("orec"))
    not_new = st != "New"
    n = F.size("hccs")
    count = F.when(n >= 10, F.lit(">=10")).otherwise(n.cast("string"))
    disabled = (F.col("orec") != "Aged") & ~F.col("age_group").isin(*AGED_AGE_GROUPS)
    has = h.isNotNull()

    asked = {
        "demographic": (first, null, null, null, null, null, null, null),
        "payment_hcc_count": (first & not_new & (n > 0), st, inst, med, dual, orec, count, star),
        "originally_disabled": (first & (F.col("originally_disabled") == "Yes") & (inst == "No"),
                                st, inst, F.col("medicaid_status"), F.col("dual_status"), star,
                                star, F.col("gender")),
        "institutional_medicaid": (first & is_inst & (F.col("medicaid_status") == "Yes"),
                                   st, inst, star, star, star, star, star),
        "disease": (has & not_new, st, inst, med, dual, orec, h, star),
        "disease_interaction": (has & not_new, st, inst, med, dual, orec, h, star),
        "disabled_interaction": (has & disabled, st, inst, star, star, star, h, star),
    }
    return F.array(*[F.when(F.coalesce(cond, F.lit(False)), _request(name, *key))
                     for name, (cond, *key) in asked.items() if only is None or name in only])


def factor_rows(scored: DataFrame, lookup: DataFrame, only: list[str] | None = None) -> DataFrame:
    """Every factor row of every family, or of those named, from one explode and one join.

    ``lookup`` is ``factor_lookup(coef)``. The demographic request matches
    nothing in the lookup and keeps the
    coefficient of its demographic row; other requests keep only matches, and
    pair requests only pairs whose second HCC the member also holds.
    """
    base = [*BASE_COLUMNS, *kept_cutoffs(scored)]
    cols = [*base, "factor_type", "coefficient", "gender", "age_group",
            "medicaid_status", "dual_status", "orec", "institutional_status", "hccs"]
    per_hcc = scored.select(*cols, "originally_disabled",
                            F.posexplode_outer("hccs").alias("_pos", "_h"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    exploded = per_hcc.select(*cols, F.explode(_requests(first, F.col("_h"), only)).alias("r")) \
        .where(F.col("r").isNotNull())
    exploded = exploded.select("*", *[F.col(f"r.{k}").alias(k) for k in LOOKUP_KEYS[1:]]) \
        .drop("r")
    joined = exploded.join(lookup, LOOKUP_KEYS, "left")
    demographic = F.col("family") == "demographic"
    keep = demographic | (F.col("l_coefficient").isNotNull() & (
        (F.col("family") != "disease_interaction")
        | F.array_contains("hccs", F.col("l_hcc_code_2"))))
    demo_text = F.concat(
        F.col("gender"), F.lit(", "), F.col("age_group"), F.lit(" Years, "),
        F.col("enrollment_status"), F.lit(" Enrollee, "),
        F.when(F.col("medicaid_status") == "Yes", "Medicaid").otherwise("Non-Medicaid"),
        F.lit(", "), F.col("dual_status"), F.lit(" Dual, "), F.col("orec"), F.lit(", "),
        F.when(F.col("institutional_status") == "Yes", "Institutional")
        .otherwise("Non-Institutional"))
    text = (F.when(demographic, demo_text)
            .when(F.col("family") == "disease",
                  F.concat(F.col("l_description"), F.lit(" (HCC "), F.col("l_hcc_code"),
                           F.lit(")")))
            .otherwise(F.col("l_description")))
    return joined.where(keep).select(
        *base, "family",
        F.when(demographic, F.col("factor_type")).otherwise(F.col("l_factor_type"))
        .alias("factor_type"),
        text.alias("risk_factor_description"),
        F.when(demographic, F.col("coefficient")).otherwise(F.col("l_coefficient"))
        .alias("coefficient"),
        F.col("l_description").alias("description"), F.col("l_short_name").alias("short_name"),
        F.col("l_hcc_code").alias("hcc_code"), F.col("l_hcc_code_1").alias("hcc_code_1"),
        F.col("l_hcc_code_2").alias("hcc_code_2"),
        F.col("l_payment_hcc_count").alias("payment_hcc_count"))


LEDGER_COLUMNS = [*MEMBER, "payment_year", "collection_start_date", "collection_end_date",
                  "model_version", "enrollment_status", "risk_model_code", *DEFAULT_FLAGS,
                  "factor_type", "risk_factor_description", "coefficient"]

FAMILY_OUTPUT = {
    "disease": [*MEMBER, "payment_year", "collection_end_date", "model_version", "factor_type",
                "coefficient", "hcc_code", "description"],
    "disease_interaction": [*MEMBER, "payment_year", "collection_end_date", "model_version",
                            "factor_type", "coefficient", "short_name", "description",
                            "hcc_code_1", "hcc_code_2"],
    "disabled_interaction": [*MEMBER, "payment_year", "collection_end_date", "model_version",
                             "factor_type", "coefficient", "hcc_code", "short_name",
                             "description"],
    "enrollment_interaction": [*MEMBER, "payment_year", "collection_end_date", "model_version",
                               "factor_type", "coefficient", "description"],
    "payment_hcc_count": [*MEMBER, "payment_year", "collection_end_date", "model_version",
                          "factor_type", "coefficient", "payment_hcc_count", "description"],
}


def family(scored: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """The factor rows of one family, with that family's columns."""
    only = ["originally_disabled", "institutional_medicaid"] \
        if name == "enrollment_interaction" else [name]
    rows = factor_rows(scored, lookup.where(F.col("family").isin(*only)), only)
    return at_each_cutoff(rows).select(*FAMILY_OUTPUT[name])


def risk_factor_ledger(rows: DataFrame) -> DataFrame:
    """Every coefficient behind each member's monthly score, with its description."""
    return rows.select(*LEDGER_COLUMNS, *kept_cutoffs(rows))
