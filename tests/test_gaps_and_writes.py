"""Gap classes, suspects without a payer, supplied code lists and published tables, worked out by hand."""

from __future__ import annotations

import datetime as dt

from riskspark.operators import members as mb
from riskspark.operators import recapture as rc
from riskspark.operators import suspecting as su
from riskspark.sources import sinks
from riskspark.sources.readers import Inputs

EVIDENCE = ("payer string, person_id string, data_source string, collection_year int, model_version string, hcc_code string, "
            "hcc_hierarchy_group string, hcc_hierarchy_group_rank int, suspect_hcc_flag int, recapturable_flag int, hcc_type string, "
            "hcc_source string, eligible_bene_flag int, risk_model_code string, filtered_by_hierarchy_flag int")


def _row(person, year, code, group, rank, kind="coded", payer="p", filtered=0):
    return (payer, person, "s", year, "HCC-V28", code, group, rank, int(kind == "suspect"), 1, kind, "payer", 1, "CNA", filtered)


def test_gap_classes(spark):
    rows = [
        _row("again", 2023, "37", "diabetes", 3), _row("again", 2024, "37", "diabetes", 3),
        _row("worse now", 2023, "38", "diabetes", 4), _row("worse now", 2024, "36", "diabetes", 2),
        _row("milder now", 2023, "36", "diabetes", 2), _row("milder now", 2024, "38", "diabetes", 4),
        _row("missed", 2023, "37", "diabetes", 3), _row("suspected", 2024, "155", "psychiatric", 5, "suspect"),
        _row("no payer", 2023, "37", "diabetes", 3, payer=None), _row("no payer", 2024, "37", "diabetes", 3, payer=None),
        _row("outranked", 2023, "38", "diabetes", 4, filtered=1),
    ]
    evidence = spark.createDataFrame(rows, EVIDENCE)
    found = rc.classified_gaps(evidence, rc.expected_gaps(evidence)).where("collection_year = 2024").collect()
    classes = sorted((r.person_id, r.gap_hcc_code or "", r.closing_hcc_code or "", r.best_current_year_hcc_code or "", r.gap_status) for r in found)
    assert classes == sorted([
        ("again", "37", "37", "37", "closed"),
        ("worse now", "38", "", "36", rc.CLOSED_HIGHER), ("worse now", "", "36", "", "new"),
        ("milder now", "36", "", "38", rc.CLOSED_LOWER), ("milder now", "", "38", "", "new"),
        ("missed", "37", "", "", "open"), ("suspected", "155", "", "", "open"),
        ("no payer", "37", "", "", "open"), ("no payer", "", "37", "", "new"),
    ])


def test_diagnosis_without_payer_stays_a_suspect(spark):
    coded = spark.createDataFrame(
        [("a", None, "s", "c1", dt.date(2025, 3, 1), "problem", "E119", "HCC-V28", "38", "Diabetes"),
         ("a", "p", "s", "c2", dt.date(2025, 3, 1), "billing_diagnosis", "E119", "HCC-V28", "38", "Diabetes")],
        "person_id string, payer string, data_source string, claim_id string, recorded_date date, condition_type string, "
        "icd_10_cm_code string, model_version string, hcc_code string, hcc_description string")
    rows = su.prior_coding_suspects(coded, su.hcc_coding_history(coded, "2025-12-31")).collect()
    found = {r.payer: (r.contributing_factor, r.suspect_date, r.current_year_billed) for r in rows}
    assert found == {None: ("E119 (missing recorded and billing dates) ", None, None),
                     "p": ("E119 last billed on 2025-03-01", dt.date(2025, 3, 1), True)}


def test_overridden_reference_table_takes_effect(spark, sf0001):
    build = lambda i: i.reference("code_lists").select("code")
    assert Inputs(spark, sf0001).derived("codes", build).count() > 0
    empty = Inputs(spark, sf0001).code_lists.limit(0)
    assert Inputs(spark, sf0001, overrides={"code_lists": empty}).derived("codes", build).count() == 0


def test_newest_version_of_a_table_wins(spark, scratch_dir):
    rows = lambda *x: spark.createDataFrame(x, "payment_year int, v string")
    read = lambda: sorted(tuple(r) for r in sinks.read_published(spark, scratch_dir, "t").collect())
    sinks.publish(rows((2024, "a")), scratch_dir, "t", "r1", 2024)
    sinks.publish(rows((2025, "a")), scratch_dir, "t", "r2", 2025)
    assert read() == [(2024, "a"), (2025, "a")]
    sinks.publish(rows((2024, "b"), (2025, "b")), scratch_dir, "t", "r3")
    assert read() == [(2024, "b"), (2025, "b")]
    for _ in range(2):  # a repeated write changes nothing more
        sinks.publish(rows((2025, "c")), scratch_dir, "t", "r4", 2025)
        assert read() == [(2024, "b"), (2025, "c")]
    rows((2025, "stopped")).write.parquet(f"{scratch_dir}/t/payment_year=2025/_data/stopped")  # no marker followed
    assert read() == [(2024, "b"), (2025, "c")]


def test_last_calendar_date_is_no_open_span(spark):
    last = dt.date(9999, 12, 31)
    spans = spark.createDataFrame(
        [("dated", dt.date(2024, 1, 1), last), ("open", dt.date(2024, 1, 1), last), ("open", dt.date(2025, 1, 1), None),
         ("apart", dt.date(2024, 1, 1), dt.date(2024, 1, 31)), ("apart", dt.date(2024, 2, 2), dt.date(2024, 2, 3))],
        "person_id string, enrollment_start_date date, enrollment_end_date date").selectExpr("*", "'p' AS payer", "'s' AS data_source")
    found = mb.continuous_enrollment_spans(spans).select("person_id", "span_start_date", "span_end_date", "span_count").collect()
    assert {tuple(r) for r in found} == {
        ("dated", dt.date(2024, 1, 1), last, 1), ("open", dt.date(2024, 1, 1), None, 2),
        ("apart", dt.date(2024, 1, 1), dt.date(2024, 1, 31), 1), ("apart", dt.date(2024, 2, 2), dt.date(2024, 2, 3), 1)}


def test_screen_suspect_appears_once_for_each_history_row(spark):
    day = dt.date(2025, 3, 1)
    screens = spark.createDataFrame(
        [("o1", "a", day, "16"), ("o1", "a", day, "16"), ("o2", "b", day, "15"), ("o3", "c", day, "14")],
        "observation_id string, person_id string, observation_date date, result string").selectExpr(
        "*", "'s' AS data_source", "'LOINC' AS normalized_code_type", "'1' AS normalized_code",
        "NULL AS source_code_type", "NULL AS source_code")
    codes = spark.createDataFrame([("Depression assessment (PHQ-9)", "loinc", "1")], "list_name string, code_system string, code string")
    catalog = spark.createDataFrame([("HCC-V28", "155", "Depression")], "model_version string, hcc_code string, hcc_description string")
    history = spark.createDataFrame(
        [("a", "p", True), ("a", "q", True), ("a", None, False)], "person_id string, payer string, current_year_billed boolean"
    ).selectExpr("*", "'s' AS data_source", "'HCC-V28' AS model_version", "'155' AS hcc_code")
    found = su.depression_screen_suspects(screens, codes, catalog, history)
    flags = lambda df: sorted((r.person_id, str(r.current_year_billed)) for r in df.collect())
    assert flags(found) == [("a", "False"), ("a", "True"), ("a", "True"), ("b", "None")]
    assert flags(su.suspect_list_all([found])) == [("a", "False"), ("a", "True"), ("b", "None")]
