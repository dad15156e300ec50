"""Suspecting: conditions that the evidence suggests but nobody billed.

Evidence streams (coding history, comorbidity, eGFR labs, BMI, PHQ-9 and
antidepressants) are each a few joins against small broadcast concept lists.
Per-member picks are aggregations with map-side combining (``max`` of a
struct) rather than windows where the rule allows, and condition rows are
reduced to distinct ``(person, year, concept, code, date)`` before they pair
with observations, so a member with a huge claim history cannot blow up a
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MEMBER, date_text, is_numeric_text
from ..sources.value_sets import V28

CLINICAL = "clinical source"
SUSPECT_COLUMNS = [*MEMBER, "model_version", "hcc_code", "hcc_description", "reason",
                   "contributing_factor", "suspect_date", "current_year_billed"]
LIST_COLUMNS = SUSPECT_COLUMNS[:-1]


def value_text(c) -> Column:
    """A measured value as printed in evidence text: six decimal places."""
    return F.col(c).cast("decimal(28,6)").cast("string") if isinstance(c, str) \
        else c.cast("decimal(28,6)").cast("string")


# -- staging --------------------------------------------------------------------

def staged_claim_conditions(conditions: DataFrame) -> DataFrame:
    """Diagnoses for risk scoring: renamed code columns, repeats dropped."""
    return conditions.select(
        "claim_id", "person_id", "payer", "recorded_date", "condition_type",
        F.col("code_system").alias("code_type"), F.col("normalized_code").alias("code"),
        "data_source").distinct()


def snomed_map(code_lists: DataFrame) -> DataFrame:
    """SNOMED-CT to ICD-10-CM targets usable without conditions."""
    rule = F.lower("map_rule")
    return (code_lists.where((F.col("list_name") == "snomed_icd_10_map")
                             & (F.col("map_group") == "1")
                             & rule.isin("true", "otherwise true"))
            .select(F.col("code").alias("_snomed"), F.col("map_target").alias("_target"))
            .distinct())


def translated_conditions(conditions: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Diagnoses for suspecting: lower-cased systems, SNOMED translated to ICD-10-CM.

    One pass: every row looks up the map only when it is SNOMED-coded; SNOMED
    rows without a usable target and rows without a system drop out. Repeated rows
    stay, so that later steps can pick their codes before anything is shuffled.
    """
    base = conditions.select(*MEMBER, "claim_id", "recorded_date", "condition_type",
                             F.lower("code_system").alias("code_type"),
                             F.col("normalized_code").alias("code"))
    snomed = F.col("code_type") == "snomed-ct"
    keyed = base.withColumn("_lookup", F.when(snomed, F.col("code")))
    joined = keyed.join(snomed_map(code_lists),
                        F.col("_lookup") == F.col("_snomed"), "left")
    keep = F.col("code_type").isNotNull() & (~snomed | F.col("_target").isNotNull())
    return joined.where(keep).select(
        *MEMBER, "claim_id", "recorded_date", "condition_type",
        F.when(snomed, F.lit("icd-10-cm")).otherwise(F.col("code_type")).alias("code_type"),
        F.when(snomed, F.col("_target")).otherwise(F.col("code")).alias("code"))


def suspect_conditions(conditions: DataFrame, code_lists: DataFrame) -> DataFrame:
    """The distinct rows of ``translated_conditions``."""
    return translated_conditions(conditions, code_lists).distinct()


def _lab_code() -> tuple[Column, Column]:
    comp_code = F.coalesce("normalized_component_code", "source_component_code")
    use_comp = comp_code.isNotNull()
    code_type = F.when(use_comp, F.lower(F.coalesce("normalized_component_type",
                                                     "source_component_type"))) \
        .otherwise(F.lower(F.coalesce("normalized_order_type", "source_order_type")))
    code = F.when(use_comp, comp_code).otherwise(F.coalesce("normalized_order_code",
                                                            "source_order_code"))
    return code_type, code


def staged_lab_results(lab_result: DataFrame) -> DataFrame:
    """One code per lab row (component when present, else order), repeats dropped."""
    code_type, code = _lab_code()
    return lab_result.select(
        "lab_result_id", "person_id", F.lit(CLINICAL).alias("payer"),
        code_type.alias("code_type"), code.alias("code"), "status", "result",
        "result_datetime", "data_source").distinct()


def staged_observations(observation: DataFrame) -> DataFrame:
    """Observations with normalized codes falling back to source codes; repeats kept."""
    return observation.select(
        "person_id", F.lit(CLINICAL).alias("payer"), "observation_date", "result",
        F.lower(F.coalesce("normalized_code_type", "source_code_type")).alias("code_type"),
        F.coalesce("normalized_code", "source_code").alias("code"), "data_source")


def concept_codes(code_lists: DataFrame, *concepts: str) -> DataFrame:
    """Codes of the named clinical concepts (compared in lower case)."""
    return (code_lists.where(F.lower("list_name").isin(*concepts))
            .select(F.col("list_name").alias("concept_name"),
                    F.lower("list_name").alias("concept"),
                    F.col("code_system").alias("_system"), F.col("code").alias("_code"))
            .distinct())


def _in_concepts(df: DataFrame, concepts: DataFrame, system="code_type", code="code",
                 how="inner") -> DataFrame:
    return df.join(concepts,
                   (F.col(system) == F.col("_system")) & (F.col(code) == F.col("_code")), how) \
        .drop("_system", "_code")


# -- conditions and coding history ---------------------------------------------------

def v28_descriptions(hcc_catalog: DataFrame) -> DataFrame:
    return (hcc_catalog.where(F.col("model_version") == V28)
            .select("model_version", "hcc_code", "hcc_description")
            .dropDuplicates(["model_version", "hcc_code"]))


def conditions_with_hcc(suspect_conds: DataFrame, hmap: DataFrame,
                        hcc_catalog: DataFrame) -> DataFrame:
    """Every ICD-10-CM diagnosis mapped to HCCs by the year after it was recorded."""
    icd = suspect_conds.where(F.col("code_type") == "icd-10-cm").withColumn(
        "payment_year", (F.year("recorded_date") + 1).cast("int"))
    m = hmap.select(F.col("payment_year").alias("_py"), "diagnosis_code", "model_version",
                    "hcc_code")
    mapped = icd.join(m, (F.col("code") == F.col("diagnosis_code"))
                      & (F.col("payment_year") == F.col("_py")))
    described = mapped.join(v28_descriptions(hcc_catalog),
                            ["model_version", "hcc_code"], "left")
    return described.select(*MEMBER, "claim_id", "recorded_date", "condition_type",
                            F.col("code").alias("icd_10_cm_code"), "model_version", "hcc_code",
                            "hcc_description").distinct()


def hcc_coding_history(cwh: DataFrame, as_of_date: str) -> DataFrame:
    """First and last recorded, last billed and billed-this-year per member and HCC.

    A category has one description, which is part of the key: Spark would sort all rows to pick a text.
    """
    billed = (F.lower("condition_type").isNotNull() & (F.lower("condition_type") != "problem")
              & F.col("payer").isNotNull())
    hist = cwh.groupBy(*MEMBER, "model_version", "hcc_code", "hcc_description").agg(
        F.min("recorded_date").alias("first_recorded"),
        F.max("recorded_date").alias("last_recorded"),
        F.max(F.when(billed, F.col("recorded_date"))).alias("last_billed"))
    as_of_year = F.year(F.lit(as_of_date).cast("date"))
    return hist.withColumn(
        "current_year_billed",
        F.coalesce(F.year("last_billed") == as_of_year, F.lit(False)))


def prior_coding_suspects(cwh: DataFrame, history: DataFrame) -> DataFrame:
    """One suspect row per coded diagnosis, dated by its history.

    A diagnosis without a payer finds no history; it stays, without a date.
    """
    h = history.select(*MEMBER, "model_version", "hcc_code", "last_billed", "last_recorded",
                       "current_year_billed")
    j = cwh.join(h, [*MEMBER, "model_version", "hcc_code"], "left")
    icd = F.col("icd_10_cm_code")
    text = (F.when(F.col("last_billed").isNotNull(),
                   F.concat(icd, F.lit(" last billed on "), date_text("last_billed")))
            .when(F.col("last_recorded").isNotNull(),
                  F.concat(icd, F.lit(" last recorded on "), date_text("last_recorded")))
            .otherwise(F.concat(icd, F.lit(" (missing recorded and billing dates) "))))
    return j.select(*MEMBER, "model_version", "hcc_code", "hcc_description",
                    F.lit("Prior coding history").alias("reason"),
                    text.alias("contributing_factor"),
                    F.coalesce("last_billed", "last_recorded").alias("suspect_date"),
                    "current_year_billed")


# -- rule helpers ------------------------------------------------------------------

def _v28_only(rows: DataFrame, hcc_catalog: DataFrame) -> DataFrame:
    """Emit V28 rows only for HCCs that have a V28 description."""
    desc = v28_descriptions(hcc_catalog).where(F.col("hcc_description").isNotNull())
    return rows.withColumn("model_version", F.lit(V28)).join(
        desc, ["model_version", "hcc_code"])


def _with_billed(rows: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    h = history.select(*keys, "model_version", "hcc_code", "current_year_billed")
    return rows.join(h, [*keys, "model_version", "hcc_code"], "left")


def _finish(rows: DataFrame, hcc_catalog: DataFrame, history: DataFrame,
            keys: list[str] | None = None) -> DataFrame:
    """Distinct suspects, each once for every history row that matches it on ``keys``."""
    keys = MEMBER if keys is None else keys
    out = _with_billed(_v28_only(rows.distinct(), hcc_catalog), history, keys)
    return out.select(*SUSPECT_COLUMNS)


# -- rules ------------------------------------------------------------------------

def comorbidity_suspects(suspect_conds: DataFrame, code_lists: DataFrame,
                         hcc_catalog: DataFrame, history: DataFrame) -> DataFrame:
    """HCC 37 when the latest diabetes and early-CKD rows share a year."""
    ckd = ("chronic kidney disease, stage 1", "chronic kidney disease, stage 2")
    concepts = concept_codes(code_lists, "diabetes", *ckd)
    rows = _in_concepts(suspect_conds, concepts)
    def pick(cond: Column) -> Column:
        return F.max(F.when(cond, F.struct(F.col("recorded_date").alias("d"),
                                           F.col("code").alias("c"),
                                           F.col("concept_name").alias("n"))))

    latest = rows.groupBy(*MEMBER).agg(
        pick(F.col("concept") == "diabetes").alias("dm"),
        pick(F.col("concept").isin(*ckd)).alias("ck"))
    both = latest.where(F.col("dm").isNotNull() & F.col("ck").isNotNull()
                        & (F.year("dm.d") == F.year("ck.d")))
    text = F.concat(F.col("dm.n"), F.lit(" ("), F.col("dm.c"), F.lit(") on "),
                    date_text("dm.d"), F.lit(") and "), F.col("ck.n"), F.lit(" ("),
                    F.col("ck.c"), F.lit(") on "), date_text("ck.d"))
    out = both.select(*MEMBER, F.lit("37").alias("hcc_code"),
                      F.lit("Comorbidity suspect").alias("reason"),
                      text.alias("contributing_factor"), F.col("dm.d").alias("suspect_date"))
    return _finish(out, hcc_catalog, history)


def _parse_result(result: Column) -> tuple[Column, Column]:
    """(value, rejected-reason) for a raw eGFR result string."""
    numeric = result.rlike(r"^[+-]?([0-9]*\.)?[0-9]+$")
    stripped = F.trim(F.when(result.contains("@"), F.regexp_replace(result, "@", ""))
                      .otherwise(F.regexp_replace(result, r"mL/min/1\.73m2", "")))
    parsed = F.when(numeric, result).when(
        ~(result.contains("unsatisfactory specimen") | result.contains(">")
          | result.contains("<")) & stripped.rlike(r"^[+-]?([0-9]*\.)?[0-9]+$"), stripped)
    return parsed.cast("double"), parsed


EGFR = "estimated glomerular filtration rate"


def _egfr_rows(lab_result: DataFrame, code_lists: DataFrame) -> DataFrame:
    code_type, code = _lab_code()
    labs = lab_result.select("lab_result_id", "person_id", "data_source", "status", "result",
                             "result_datetime", code_type.alias("code_type"),
                             code.alias("code"))
    return _in_concepts(labs, concept_codes(code_lists, EGFR)).drop("concept", "concept_name")


def clean_egfr_results(lab_result: DataFrame, code_lists: DataFrame) -> DataFrame:
    """eGFR results parsed to numbers; cancelled, censored and invalid rows dropped."""
    rows = _egfr_rows(lab_result, code_lists).distinct()
    ok_status = F.col("status").isNotNull() & ~F.col("status").isin("cancelled",
                                                                     "entered-in-error")
    value, parsed = _parse_result(F.col("result"))
    return (rows.where(F.col("result").isNotNull() & ok_status & parsed.isNotNull())
            .select("lab_result_id", "person_id", "data_source", "code",
                    F.to_date("result_datetime").alias("result_date"),
                    value.alias("result_value"))
            .distinct())


def egfr_result_quarantine(lab_result: DataFrame, code_lists: DataFrame) -> DataFrame:
    """eGFR rows the parser rejects, once per copy, with the first reason."""
    rows = _egfr_rows(lab_result, code_lists)
    result = F.col("result")
    _, parsed = _parse_result(result)
    reason = (F.when(result.isNull(), "null_result")
              .when(F.col("status").isNull() | F.col("status").isin("cancelled",
                                                                    "entered-in-error"),
                    "bad_status")
              .when(result.contains("unsatisfactory specimen"), "unsatisfactory")
              .when(result.contains(">") | result.contains("<"), "censored")
              .when(parsed.isNull(), "unparseable"))
    return rows.select("lab_result_id", "person_id", "data_source", "status", "result",
                       reason.alias("reason")).where(F.col("reason").isNotNull())


def ckd_lab_suspects(egfr: DataFrame, hcc_catalog: DataFrame, history: DataFrame) -> DataFrame:
    """CKD stage from the highest eGFR since a test 90+ days before the newest."""
    dated = egfr.where(F.col("result_date").isNotNull())
    w = Window.partitionBy("person_id", "data_source")
    newest = F.max("result_date").over(w)
    anchored = dated.withColumn(
        "_anchor", F.max(F.when(F.col("result_date") <= F.date_sub(newest, 90),
                                F.col("result_date"))).over(w))
    since = anchored.where(F.col("_anchor").isNotNull()
                           & (F.col("result_date") >= F.col("_anchor")))
    best = since.groupBy("person_id", "data_source").agg(
        F.max(F.struct(F.col("result_value").alias("v"), F.col("result_date").alias("d"),
                       F.col("code").alias("c"))).alias("b"))
    v = F.col("b.v")
    hcc = (F.when((v >= 0) & (v <= 14), "326").when((v >= 15) & (v <= 29), "327")
           .when((v >= 30) & (v <= 44), "328").when((v >= 45) & (v <= 59), "329"))
    out = best.select(
        "person_id", F.lit(CLINICAL).alias("payer"), "data_source", hcc.alias("hcc_code"),
        F.lit("Lab result suspect").alias("reason"),
        F.concat(F.lit("eGFR ("), F.col("b.c"), F.lit(") result "), value_text(v),
                 F.lit(" on "), date_text("b.d")).alias("contributing_factor"),
        F.col("b.d").alias("suspect_date")).where(F.col("hcc_code").isNotNull())
    return _finish(out, hcc_catalog, history)


def _numeric_observations(observation: DataFrame, code_lists: DataFrame,
                          concept: str) -> DataFrame:
    obs = staged_observations(observation)
    rows = _in_concepts(obs, concept_codes(code_lists, concept))
    return rows.where(is_numeric_text("result")).withColumn("value",
                                                            F.col("result").cast("double"))


def obesity_suspects(observation: DataFrame, suspect_conds: DataFrame, code_lists: DataFrame,
                     hcc_catalog: DataFrame, history: DataFrame) -> DataFrame:
    """HCC 48 from BMI alone (40+) or with a related condition in the same year.

    Results below 30 count in no rule and go before the join.
    """
    bmi = _numeric_observations(observation, code_lists, "bmi").select(
        "person_id", "data_source", "observation_date", "value",
        F.year("observation_date").alias("_year")).where("value >= 30").distinct()
    related = concept_codes(code_lists, "obstructive sleep apnea", "diabetes",
                            "essential hypertension")
    conds = (_in_concepts(suspect_conds, related)
             .select(F.col("person_id").alias("_pid"), F.year("recorded_date").alias("_cyear"),
                     "concept", "concept_name", F.col("code").alias("_ccode"),
                     F.col("recorded_date").alias("_cdate"), F.col("payer").alias("_cpayer"))
             .distinct())
    pairs = bmi.join(conds, (F.col("person_id") == F.col("_pid"))
                     & (F.col("_year") == F.col("_cyear")))
    fits = (((F.col("concept") == "obstructive sleep apnea") & (F.col("value") >= 30))
            | (F.col("concept").isin("diabetes", "essential hypertension")
               & (F.col("value") >= 35)))
    bmi_text = F.concat(F.lit("BMI result "), value_text("value"))
    with_cond = pairs.where(fits).select(
        "person_id", F.col("_cpayer").alias("payer"), "data_source",
        F.concat(bmi_text, F.lit(" with "), F.col("concept_name"), F.lit("("), F.col("_ccode"),
                 F.lit(" on "), date_text("_cdate"), F.lit(")")).alias("contributing_factor"),
        F.col("observation_date").alias("suspect_date"))
    alone = bmi.where(F.col("value") >= 40).select(
        "person_id", F.lit(CLINICAL).alias("payer"), "data_source",
        bmi_text.alias("contributing_factor"), F.col("observation_date").alias("suspect_date"))
    out = with_cond.unionByName(alone).select(
        "person_id", "payer", "data_source", F.lit("48").alias("hcc_code"),
        F.lit("Observation suspect").alias("reason"), "contributing_factor", "suspect_date")
    return _finish(out, hcc_catalog, history, keys=["person_id", "data_source"])


PHQ9 = "depression assessment (phq-9)"


def depression_screen_suspects(observation: DataFrame, code_lists: DataFrame,
                               hcc_catalog: DataFrame, history: DataFrame) -> DataFrame:
    """HCC 155 when one of a person's last three PHQ-9 scores is 15 or more."""
    phq = _numeric_observations(observation, code_lists, PHQ9)
    w = Window.partitionBy("person_id", "data_source").orderBy(
        F.col("observation_date").desc_nulls_last(), F.col("value").asc())
    last3 = phq.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 3)
    best = last3.groupBy("person_id", "data_source").agg(
        F.max(F.struct(F.col("value").alias("v"), F.col("observation_date").alias("d")))
        .alias("b"))
    out = best.where(F.col("b.v") >= 15).select(
        "person_id", F.lit(CLINICAL).alias("payer"), "data_source",
        F.lit("155").alias("hcc_code"), F.lit("Observation suspect").alias("reason"),
        F.concat(F.lit("PHQ-9 result "), value_text("b.v"), F.lit(" on "), date_text("b.d"))
        .alias("contributing_factor"), F.col("b.d").alias("suspect_date"))
    return _finish(out, hcc_catalog, history, keys=["person_id", "data_source"])


MEDICATION_COLUMNS = [*MEMBER, "code_system", "code", "dispensing_date"]


def all_medications(pharmacy_claim: DataFrame, medication: DataFrame) -> DataFrame:
    """Pharmacy NDCs plus clinical NDC and RxNorm codes, duplicates kept."""
    pharmacy = pharmacy_claim.select(
        "person_id", "payer", "data_source", F.lit("ndc").alias("code_system"),
        F.col("ndc_code").alias("code"),
        F.coalesce("dispensing_date", "paid_date").alias("dispensing_date"))
    source_type = F.lower("source_code_type")
    codes = F.array_compact(F.array(
        F.when(F.col("ndc_code").isNotNull(),
               F.struct(F.lit("ndc").alias("s"), F.col("ndc_code").alias("c"))),
        F.when(source_type == "ndc", F.struct(F.lit("ndc").alias("s"),
                                              F.col("source_code").alias("c"))),
        F.when(F.col("rxnorm_code").isNotNull(),
               F.struct(F.lit("rxnorm").alias("s"), F.col("rxnorm_code").alias("c"))),
        F.when(source_type == "rxnorm", F.struct(F.lit("rxnorm").alias("s"),
                                                 F.col("source_code").alias("c")))))
    clinical = medication.select("person_id", "data_source", "dispensing_date",
                                 F.explode(codes).alias("x")).select(
        "person_id", F.lit(CLINICAL).alias("payer"), "data_source",
        F.col("x.s").alias("code_system"), F.col("x.c").alias("code"), "dispensing_date")
    return pharmacy.unionByName(clinical).select(*MEDICATION_COLUMNS)


ANTIDEPRESSANT = "antidepressant medication"


def medication_suspects(meds: DataFrame, code_lists: DataFrame, hcc_catalog: DataFrame,
                        history: DataFrame, as_of_date: str) -> DataFrame:
    """HCC 155 for each antidepressant dispensed in the five years before as-of."""
    rows = _in_concepts(meds, concept_codes(code_lists, ANTIDEPRESSANT), system="code_system")
    since = F.add_months(F.lit(as_of_date).cast("date"), -60)
    out = rows.where(F.col("dispensing_date") >= since).select(
        *MEMBER, F.lit("155").alias("hcc_code"), F.lit("Medication suspect").alias("reason"),
        F.concat(F.col("concept_name"), F.col("code"), F.lit(") dispensed on "),
                 date_text("dispensing_date")).alias("contributing_factor"),
        F.col("dispensing_date").alias("suspect_date"))
    return _finish(out, hcc_catalog, history)


# -- lists ------------------------------------------------------------------------

def suspect_list_all(streams: list[DataFrame]) -> DataFrame:
    """The distinct suspects of each rule, one rule after another."""
    out = streams[0].select(*SUSPECT_COLUMNS).distinct()
    for s in streams[1:]:
        out = out.unionByName(s.select(*SUSPECT_COLUMNS).distinct())
    return out


def suspect_list(list_all: DataFrame) -> DataFrame:
    """Rows whose HCC has not been billed this year (false or unknown)."""
    return list_all.where(~F.coalesce("current_year_billed", F.lit(False))) \
        .select(*LIST_COLUMNS)


def suspect_rollup(open_list: DataFrame) -> DataFrame:
    """The most recent evidence per member, version and HCC."""
    rest = ["hcc_description", "reason", "contributing_factor"]
    w = Window.partitionBy(*MEMBER, "model_version", "hcc_code").orderBy(
        F.col("suspect_date").desc_nulls_last(), *[c.asc_nulls_last() for c in map(F.col, rest)])
    top = open_list.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return top.select(*MEMBER, "model_version", "hcc_code", *rest,
                      F.col("suspect_date").alias("latest_suspect_date"))


def suspect_summary(open_list: DataFrame, patient: DataFrame, as_of_date: str) -> DataFrame:
    """Living members with open suspects: sex, birth date, age and row count."""
    counts = open_list.groupBy(*MEMBER).agg(F.count(F.lit(1)).alias("suspecting_gaps"))
    living = (patient.where(F.col("death_date").isNull())
              .dropDuplicates(["person_id", "data_source"])
              .select("person_id", "data_source", "sex", "birth_date"))
    j = counts.join(living, ["person_id", "data_source"])
    hours = F.datediff(F.lit(as_of_date).cast("date"), F.col("birth_date")) * 24
    return j.select(*MEMBER, F.col("sex").alias("patient_sex"),
                    F.col("birth_date").alias("patient_birth_date"),
                    F.floor(hours / F.lit(8766)).cast("int").alias("patient_age"),
                    "suspecting_gaps")


def suspect_counts_by_reason(open_list: DataFrame) -> DataFrame:
    """Open-suspect rows and distinct members per source, reason and HCC."""
    return open_list.groupBy("data_source", "reason", "model_version", "hcc_code").agg(
        F.count(F.lit(1)).alias("suspect_rows"),
        F.countDistinct(F.struct("person_id", "payer")).alias("members"))
