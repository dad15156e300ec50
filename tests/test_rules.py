"""Rule-level tests on small tables built here, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from riskspark.operators import diagnoses as dx
from riskspark.operators import members as mb
from riskspark.operators import recapture as rc
from riskspark.operators import scores as sc
from riskspark.operators import suspecting as su
from riskspark.plans import scoring
from riskspark.sources.value_sets import adjustment_rates

D = dt.date


def test_hierarchy_replaces_rather_than_removes(spark):
    # 80 excludes 77 and 78, 77 excludes 78: {77, 78, 80} becomes {77, 80}.
    catalog = spark.createDataFrame(
        [("HCC-V28", "80", ["77", "78"]), ("HCC-V28", "77", ["78"]), ("HCC-V28", "78", [])],
        "model_version string, hcc_code string, hccs_to_exclude array<string>")
    rows = spark.createDataFrame(
        [("p", "a", "s", 2026, "HCC-V28", D(2025, 12, 31),
          [(D(2025, 1, 5), "77"), (D(2025, 2, 1), "78"), (D(2025, 3, 1), "80"),
           (D(2025, 3, 1), "999")])],
        "person_id string, payer string, data_source string, payment_year int, "
        "model_version string, collection_end_date date, "
        "hcc_firsts array<struct<first_date:date,hcc_code:string>>")
    out = dx.hcc_sets(rows, dx.exclusion_maps(catalog)).collect()[0]
    assert sorted(out["hccs"]) == ["77", "80", "999"]


def test_heart_failure_needs_support_in_v28(spark):
    catalog = spark.createDataFrame([("HCC-V28", "1", [])],
                                    "model_version string, hcc_code string, "
                                    "hccs_to_exclude array<string>")
    schema = ("person_id string, payer string, data_source string, payment_year int, "
              "model_version string, collection_end_date date, "
              "hcc_firsts array<struct<first_date:date,hcc_code:string>>")
    rows = spark.createDataFrame([
        ("a", "p", "s", 2026, "HCC-V28", D(2025, 12, 31), [(D(2025, 1, 1), "223")]),
        ("b", "p", "s", 2026, "HCC-V28", D(2025, 12, 31),
         [(D(2025, 1, 1), "223"), (D(2025, 1, 1), "221")]),
        ("c", "p", "s", 2026, "HCC-V24", D(2025, 12, 31), [(D(2025, 1, 1), "223")]),
        # Held only from June, so not yet held at a May cutoff.
        ("d", "p", "s", 2026, "HCC-V28", D(2025, 5, 31),
         [(D(2025, 6, 1), "221"), (D(2025, 1, 1), "223")]),
    ], schema)
    got = {r["person_id"]: sorted(r["hccs_raw"])
           for r in dx.hcc_sets(rows, dx.exclusion_maps(catalog)).collect()}
    assert got == {"a": [], "b": ["221", "223"], "c": ["223"], "d": []}


def test_score_arithmetic_examples(spark):
    rates = adjustment_rates(spark, [("HCC-V24", 2025, "1.000", "0.040", "1.00"),
                                     ("HCC-V24", 2024, "1.146", "0.059", "0.67"),
                                     ("HCC-V28", 2024, "1.015", "0.059", "0.33")])
    ledger_schema = ("person_id string, payer string, data_source string, factor_type string, "
                     "model_version string, payment_year int, collection_start_date date, "
                     "collection_end_date date, risk_model_code string, enrollment_status string, "
                     "enrollment_status_default boolean, orec_default boolean, "
                     "coefficient decimal(28,6)")
    base = ("m1", "p", "s")
    rows = [
        (*base, "Demographic", "HCC-V24", 2025, D(2024, 1, 1), D(2024, 12, 31), "CNA",
         "Continuing", False, False, Decimal("0.450")),
        (*base, "Demographic", "HCC-V24", 2025, D(2024, 1, 1), D(2024, 12, 31), "CNA",
         "Continuing", False, False, Decimal("0.350")),
        ("m2", "p", "s", "Disease", "HCC-V24", 2024, D(2023, 1, 1), D(2023, 12, 31), "CNA",
         "Continuing", False, False, Decimal("1.000")),
        ("m2", "p", "s", "Disease", "HCC-V28", 2024, D(2023, 1, 1), D(2023, 12, 31), "CNA",
         "Continuing", False, False, Decimal("1.000")),
    ]
    ledger = spark.createDataFrame(rows, ledger_schema)
    months = spark.createDataFrame([("m1", "p", "s", 2025, 2), ("m2", "p", "s", 2024, 3)],
                                   "person_id string, payer string, data_source string, "
                                   "year int, member_months bigint")
    by_type = sc.scores_by_factor_type(sc.adjusted_risk_scores(sc.raw_risk_scores(ledger), rates),
                                       months)
    got = {r["person_id"]: r for r in by_type.collect()}
    m1, m2 = got["m1"], got["m2"]
    assert m1["blended_risk_score"] == Decimal("0.800")
    assert m1["v28_risk_score"] is None
    assert m1["payment_risk_score"] == Decimal("0.768")
    assert m1["payment_risk_score_weighted_by_months"] == Decimal("1.536")
    assert m2["v24_risk_score"] == Decimal("0.670")
    assert m2["v28_risk_score"] == Decimal("0.330")
    assert m2["normalized_risk_score"] == Decimal("0.910")
    assert m2["payment_risk_score"] == Decimal("0.856")
    assert m2["payment_risk_score_weighted_by_months"] == Decimal("2.568")


def test_rounding_happens_before_the_monthly_sum(spark):
    rates = adjustment_rates(spark, [("HCC-V28", 2026, "1.067", "0.000", "1.00")])
    schema = ("person_id string, payer string, data_source string, factor_type string, "
              "model_version string, payment_year int, collection_start_date date, "
              "collection_end_date date, risk_model_code string, enrollment_status string, "
              "enrollment_status_default boolean, orec_default boolean, "
              "coefficient decimal(28,6)")
    rows = [("m", "p", "s", t, "HCC-V28", 2026, D(2025, 1, 1), D(2025, 12, 31), "CNA",
             "Continuing", False, False, Decimal(c)) for t, c in [("Demographic", "0.465"),
                                                                  ("Disease", "0.166")]]
    ledger = spark.createDataFrame(rows, schema)
    months = spark.createDataFrame([], "person_id string, payer string, data_source string, "
                                       "year int, member_months bigint")
    monthly = sc.scores_monthly(sc.scores_by_factor_type(
        sc.adjusted_risk_scores(sc.raw_risk_scores(ledger), rates), months)).collect()[0]
    assert monthly["normalized_risk_score"] == Decimal("0.592")
    assert monthly["member_months"] is None


def test_latest_cutoff_is_per_member_within_source(spark):
    schema = "person_id string, payer string, data_source string, payment_year int, " \
             "collection_end_date date, x int"
    df = spark.createDataFrame([("1", "p", "a", 2026, D(2025, 1, 31), 1),
                                ("1", "p", "a", 2026, D(2025, 2, 28), 2),
                                ("1", "p", "b", 2026, D(2025, 1, 31), 3)], schema)
    got = sorted(r["x"] for r in sc.at_latest_cutoff(df, 2026).collect())
    assert got == [2, 3]


def test_egfr_parsing(spark):
    # Made-up lab rows covering accepted and rejected result texts.
    results = ["60", "59.5", ".5", "+61", "-1", "@45", "42mL/min/1.73m2", " 57",
               ".", "1.", "1..2", "abc.def", "1a", None, ">90", "<15",
               "unsatisfactory specimen", "6e1"]
    rows = [(i, "p", None, None, None, None, "loinc", None, "33914-3", None, "final", r,
             dt.datetime(2025, 1, 1, 10), "ehr") for i, r in enumerate(results)]
    labs = spark.createDataFrame(rows, su_schema())
    code_lists = spark.createDataFrame(
        [("Estimated Glomerular Filtration Rate", "loinc", "33914-3")],
        "list_name string, code_system string, code string")
    got = {r["lab_result_id"]: r["result_value"]
           for r in su.clean_egfr_results(labs, code_lists).collect()}
    assert got == {0: 60.0, 1: 59.5, 2: 0.5, 3: 61.0, 4: -1.0, 5: 45.0, 6: 42.0, 7: 57.0}
    reasons = {r["lab_result_id"]: r["reason"]
               for r in su.egfr_result_quarantine(labs, code_lists).collect()}
    assert reasons[13] == "null_result" and reasons[14] == "censored"
    assert reasons[16] == "unsatisfactory" and reasons[10] == "unparseable"


def su_schema() -> str:
    return ("lab_result_id long, person_id string, normalized_order_type string, "
            "source_order_type string, normalized_order_code string, source_order_code string, "
            "normalized_component_type string, source_component_type string, "
            "normalized_component_code string, source_component_code string, status string, "
            "result string, result_datetime timestamp, data_source string")


def test_age_bands(spark):
    from riskspark.functions.columns import age_band

    rows = [(64, "New", "0"), (64, "New", None), (64, "New", "1"), (64, "Continuing", "0"),
            (66, "New", "1"), (66, "Continuing", "1"), (-1, "New", None), (97, "New", None),
            (34, "Continuing", None)]
    df = spark.createDataFrame(rows, "age int, status string, orec string")
    got = [r[0] for r in df.select(age_band("age", "status", "orec")).collect()]
    assert got == ["65", "65", "60-64", "60-64", "66", "65-69", None, ">=95", "0-34"]


def test_covered_months_and_status(spark):
    periods = spark.createDataFrame([(2025, 2024, D(2024, 1, 1), D(2024, 12, 31))],
                                    "payment_year int, collection_year int, "
                                    "collection_start_date date, collection_end_date date")
    cols = mb.SPAN_COLUMNS
    base = dict.fromkeys(cols)

    def span(pid, payer, start, end):
        r = dict(base, person_id=pid, payer=payer, data_source="s",
                 enrollment_start_date=start, enrollment_end_date=end)
        return tuple(r[c] for c in cols)

    schema = ("person_id string, payer string, enrollment_start_date date, "
              "enrollment_end_date date, original_reason_entitlement_code string, "
              "dual_status_code string, medicare_status_code string, enrollment_status string, "
              "long_term_institutional_flag int, institutional_snp_flag int, data_source string")
    spans = spark.createDataFrame([
        span("a", "p", D(2024, 1, 1), D(2024, 6, 30)),
        span("a", "p", D(2024, 6, 1), D(2024, 11, 30)),
        span("b", "p", D(2024, 1, 1), D(2024, 12, 31)),
        span("c", "p", D(2024, 5, 1), D(2024, 3, 1)),     # ends before it starts
        span("d", None, D(2024, 1, 1), None),             # null payer, open span
    ], schema)
    years = mb.member_years(mb.enrollment_spans_by_year(spans, periods))
    cm = {r["person_id"]: r["covered_months"] for r in years.collect()}
    assert cm == {"a": 11, "b": 12, "c": 0, "d": 24}
    status = {r["person_id"]: (r["enrollment_status"], r["enrollment_status_default"])
              for r in mb.member_enrollment_status(years, periods).collect()}
    assert status == {"a": ("New", False), "b": ("Continuing", False), "c": ("New", False),
                      "d": ("New", True)}


def test_continuous_spans_merge_touching_and_open(spark):
    schema = ("person_id string, payer string, data_source string, "
              "enrollment_start_date date, enrollment_end_date date")
    spans = spark.createDataFrame([
        ("a", "p", "s", D(2024, 1, 1), D(2024, 3, 31)),
        ("a", "p", "s", D(2024, 4, 1), D(2024, 6, 30)),
        ("a", "p", "s", D(2024, 4, 1), D(2024, 6, 30)),
        ("a", "p", "s", D(2024, 8, 1), None),
        ("a", "p", "s", D(2025, 1, 1), D(2025, 2, 1)),
        ("a", "p", "s", D(2024, 9, 1), D(2024, 8, 1)),
    ], schema)
    got = sorted((r["span_start_date"], r["span_end_date"], r["span_count"])
                 for r in mb.continuous_enrollment_spans(spans).collect())
    assert got == [(D(2024, 1, 1), D(2024, 6, 30), 2), (D(2024, 8, 1), None, 2)]


def test_recapture_rates_ytd_uses_whole_year_total(spark):
    schema = ("payer string, data_source string, payment_year int, payment_year_month date, "
              "closed_hccs long, open_hccs long, total_hccs long, recapture_rate decimal(28,6)")
    monthly = spark.createDataFrame([
        ("p", "s", 2026, D(2026, 1, 1), 1, 1, 2, Decimal("0.5")),
        ("p", "s", 2026, D(2026, 2, 1), 0, 2, 2, Decimal("0")),
    ], schema)
    got = sorted((r["payment_year_month"], r["ytd_closed_hccs"], r["yearly_total_hccs"],
                  r["ytd_recapture_rate"]) for r in rc.recapture_rates_ytd(monthly).collect())
    assert got == [(D(2026, 1, 1), 1, 4, Decimal("0.25")), (D(2026, 2, 1), 1, 4, Decimal("0.25"))]


def test_suspect_rollup_keeps_latest_per_source(spark):
    schema = ("person_id string, payer string, data_source string, model_version string, "
              "hcc_code string, hcc_description string, reason string, "
              "contributing_factor string, suspect_date date")
    rows = [("1", "p", "a", "HCC-V28", "37", "d", "r", "x", D(2025, 1, 1)),
            ("1", "p", "a", "HCC-V28", "37", "d", "r", "y", D(2025, 3, 1)),
            ("1", "p", "b", "HCC-V28", "37", "d", "r", "z", D(2025, 2, 1)),
            ("1", "p", "b", "HCC-V28", "37", "d", "r", "w", None)]
    got = sorted((r["data_source"], r["latest_suspect_date"]) for r in
                 su.suspect_rollup(spark.createDataFrame(rows, schema)).collect())
    assert got == [("a", D(2025, 3, 1)), ("b", D(2025, 2, 1))]


def test_no_python_udf_in_scoring_plan(spark, sf0001):
    from riskspark.plans import scoring

    plan = scoring.scoring(spark, sf0001).monthly._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_carry_forward_copies_latest_year_once(spark):
    df = spark.createDataFrame([(2023, "a"), (2024, "b"), (2024, "b")], "y int, c string")
    got = sorted(tuple(r) for r in dx.carry_forward(df, "y").distinct().collect())
    assert got == [(2023, "a"), (2024, "b"), (2025, "b")]


def test_medication_feed_off_is_empty_table(spark, sf0001):
    from riskspark.plans import suspecting

    s = suspecting.suspecting(spark, sf0001, clinical_enabled=False)
    assert s.inputs.lab_result.count() == 0
    assert set(s.list_all.select("reason").distinct().toPandas()["reason"]) <= {
        "Prior coding history", "Comorbidity suspect", "Medication suspect"}


def test_member_months_count_each_month_once(spark):
    """Months are put into one number a year before rows move; texts of another form count as they stand."""
    texts = ["202401", "202401", "202412", "2024-02", "2024-02", "202413", "202501", None]
    out = mb.member_months_by_year(spark.createDataFrame([("m", None, "s", t) for t in texts], "person_id string, payer string, data_source string, year_month string"))
    assert {r.year: r.member_months for r in out.collect()} == {2024: 4, 2025: 1, None: 0}
    assert "partial_bit_or" in out._jdf.queryExecution().executedPlan().toString()


def test_claim_lines_are_dealt_out_before_copies_are_dropped(spark, sf0001):
    """A task that reads claims keeps none of them in memory."""
    plan = scoring.eligible_claim_lines(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    dealt, read = plan.split("Exchange hashpartitioning(person_id", 1)
    drops_copies = lambda steps: any("HashAggregate" in x and "claim_line_number" in x for x in steps.splitlines())
    assert drops_copies(dealt) and not drops_copies(read)


def test_member_years_move_enrollment_once(spark, sf0001):
    """Spans are dealt out by person before each becomes several years; the years then lie where they are needed."""
    years = scoring.scoring(spark, sf0001).member_years
    plan = years._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
