"""Recapture status and rates, worked out by hand."""

from __future__ import annotations

import datetime as dt

from riskspark.operators import diagnoses as dx
from riskspark.operators import recapture as rc

DAY = dt.date


def test_rates_count_the_earliest_evidence_of_each_gap(spark):
    row = lambda person, status, day, suspect=0, kind="coded", filtered=0: (person, status, day, suspect, kind, filtered)
    status = spark.createDataFrame([
        row("a", "closed", DAY(2024, 1, 5)), row("a", "open", DAY(2024, 3, 5)),  # later, so not counted
        row("b", "open", DAY(2024, 1, 20)), row("c", rc.CLOSED_HIGHER, DAY(2024, 2, 10), 1),
        row("d", "new", DAY(2024, 1, 1)), row("e", "open", DAY(2024, 1, 1), 1, "suspect"),
        row("f", "open", DAY(2024, 1, 1), filtered=1), row("g", rc.INELIGIBLE, DAY(2024, 1, 1)),
    ], "person_id string, gap_status string, recorded_date date, suspect_hcc_flag int, hcc_type string, filtered_by_hierarchy_flag int"
    ).selectExpr("*", "'p' AS payer", "'s' AS data_source", "2025 AS payment_year", "'HCC-V28' AS model_version",
                 "'37' AS hcc_code", "1 AS recapturable_flag", "'n' AS rendering_npi")
    monthly = rc.recapture_rates_monthly(status).orderBy("payment_year_month")
    share = lambda x: None if x is None else round(float(x), 3)
    found = [(r.payment_year_month, r.closed_hccs, r.open_hccs, r.total_hccs, share(r.recapture_rate),
              r.no_suspects_total_hccs, share(r.no_suspects_recapture_rate)) for r in monthly.collect()]
    assert found == [(DAY(2025, 1, 1), 1, 1, 2, 0.5, 2, 0.5), (DAY(2025, 2, 1), 1, 0, 1, 1.0, None, None)]
    year = rc.recapture_rates(monthly).first()
    assert (year.closed_hccs, year.open_hccs, year.total_hccs, share(year.recapture_rate)) == (2, 1, 3, 0.667)
    assert (year.no_suspects_total_hccs, share(year.no_suspects_recapture_rate)) == (2, 0.5)
    so_far = rc.recapture_rates_ytd(monthly).orderBy("payment_year_month").collect()
    assert [(r.ytd_closed_hccs, r.ytd_open_hccs, r.yearly_total_hccs, share(r.ytd_recapture_rate)) for r in so_far] == [
        (1, 1, 3, 0.333), (2, 1, 3, 0.667)]
    # a, b and e: e is a suspect row, which still is an open gap of its provider
    gaps = rc.open_gaps_by_npi(status).first()
    assert (gaps.rendering_npi, gaps.open_gaps, gaps.members) == ("n", 3, 3)


def test_status_meets_the_year_of_its_gap(spark):
    evidence = spark.createDataFrame([
        ("open", 2023, DAY(2023, 5, 1), "CNA", 1), ("closed", 2024, DAY(2024, 5, 1), "CNA", 1),
        ("closed", 2024, DAY(2024, 7, 1), "CFA", 1), ("no gap", 2024, DAY(2024, 5, 1), "CNA", 1),
        ("not eligible", 2024, DAY(2024, 5, 1), "CNA", 0),
    ], "person_id string, collection_year int, recorded_date date, risk_model_code string, eligible_bene_flag int").selectExpr(
        "*", "'p' AS payer", "'s' AS data_source", "'HCC-V28' AS model_version", "'37' AS hcc_code", "'Diabetes' AS hcc_description",
        "'diabetes' AS hcc_hierarchy_group", "3 AS hcc_hierarchy_group_rank", "0 AS suspect_hcc_flag", "'Coded' AS reason",
        "'coded' AS hcc_type", "'payer' AS hcc_source", "1 AS hcc_chronic_flag", "1 AS recapturable_flag", "1 AS eligible_claim_flag",
        "'c' AS claim_id", "'n' AS rendering_npi", "0 AS filtered_by_hierarchy_flag")
    gaps = spark.createDataFrame([("open", "open", 0), ("closed", "closed", 0)],
                                 "person_id string, gap_status string, filtered_by_hierarchy_flag int").selectExpr(
        "*", "'p' AS payer", "'s' AS data_source", "'HCC-V28' AS model_version", "'37' AS hcc_code", "2025 AS payment_year",
        "0 AS suspect_hcc_flag")
    found = rc.hcc_status(evidence, gaps).collect()
    assert sorted((r.person_id, r.payment_year, r.gap_status, r.recorded_date.month, r.risk_model_code) for r in found) == [
        ("closed", 2025, "closed", 5, "CFA"), ("closed", 2025, "closed", 7, "CFA"),  # the latest evidence names the model
        ("no gap", 2025, rc.INELIGIBLE, 5, "CNA"), ("open", 2025, "open", 5, "CNA")]


V28 = "HCC-V28"
MEMBER = "person_id string, payer string, data_source string"


def test_evidence_is_enriched(spark):
    catalog = spark.createDataFrame([(V28, "263", [("heart", 7), ("vascular", 1)], 1), (V28, "38", None, None)],
                                    "model_version string, hcc_code string, hierarchy array<struct<hcc_hierarchy_group string, hcc_hierarchy_group_rank int>>, chronic_flag int")
    demographic = spark.createDataFrame([("a", "p", "s", 2025, DAY(2024, 6, 30), V28, "CNA"), ("a", "p", "s", 2025, DAY(2024, 12, 31), V28, "CFA")],
                                        f"{MEMBER}, payment_year int, collection_end_date date, model_version string, risk_model_code string")
    eligible = spark.createDataFrame([("a", "p", "s", 2024), ("c", "p", "s", 2024)], f"{MEMBER}, collection_year int")
    claims = spark.createDataFrame([("a", "p", "s", "c1", "n1"), ("a", "p", "s", "c1", "n1"), ("a", "p", "s", "c1", "n2")], f"{MEMBER}, claim_id string, rendering_npi string")
    row = lambda person, code, claim, day=DAY(2024, 5, 1), version=V28, counts=1: (person, "p", "s", claim, day, version, code, counts)
    evidence = spark.createDataFrame([row("a", "263", "c1"), row("a", "38", None), row("c", "263", "c9", counts=0), row("d", "263", None), row("a", None, "c1"),
                                      row("a", "85", None, DAY(2025, 1, 1), "HCC-V24"), row("a", "999", None, DAY(2025, 1, 1))],
                                     f"{MEMBER}, claim_id string, recorded_date date, model_version string, hcc_code string, eligible_claim_flag int").selectExpr(
        "*", "'d' AS hcc_description", "'r' AS reason", "'coded' AS hcc_type", "'payer' AS hcc_source", "0 AS suspect_hcc_flag")
    found = rc.recapture_evidence(evidence, rc.category_facts(catalog, rc.chronic_hccs(catalog)), rc.member_year_facts(demographic, eligible), claims).collect()
    got = sorted((r.person_id, r.hcc_code, r.hcc_hierarchy_group, r.hcc_hierarchy_group_rank, str(r.rendering_npi), str(r.risk_model_code), r.eligible_bene_flag, r.recapturable_flag) for r in found)
    assert got == [
        ("a", "263", "heart", 7, "n1", "CFA", 1, 1), ("a", "263", "heart", 7, "n2", "CFA", 1, 1), ("a", "263", "vascular", 1, "n1", "CFA", 1, 1), ("a", "263", "vascular", 1, "n2", "CFA", 1, 1),
        ("a", "38", rc.NO_HIERARCHY, 1, "None", "CFA", 1, 0), ("a", "999", rc.NO_HIERARCHY, 1, "None", "None", 0, 0),
        ("c", "263", "heart", 7, "None", "None", 1, 0), ("c", "263", "vascular", 1, "None", "None", 1, 0),
        ("d", "263", "heart", 7, "None", "None", 0, 1), ("d", "263", "vascular", 1, "None", "None", 0, 1)]


def test_better_ranks_supersede_within_their_group_and_kind(spark):
    row = lambda code, group, rank, suspect=0, counts=1, payer="p": ("a", payer, "s", 2024, V28, code, group, rank, suspect, 1, counts)
    rows = spark.createDataFrame([row("36", "diabetes", 2), row("37", "diabetes", 3), row("38", "diabetes", 4, suspect=1), row("35", "diabetes", 1, counts=0), row("263", "heart", 7)],
                                 f"{MEMBER}, collection_year int, model_version string, hcc_code string, hcc_hierarchy_group string, hcc_hierarchy_group_rank int, "
                                 "suspect_hcc_flag int, hcc_chronic_flag int, recapturable_flag int")
    assert {r.hcc_code: r.filtered_by_hierarchy_flag for r in rc.recapturable_hccs(rows).collect()} == {"36": 0, "37": 1, "38": 0, "263": 0}


def classified(spark, rows):
    """Classified gaps of member a for collection year 2024, given code, group, rank, status, type and suspect flag."""
    return spark.createDataFrame(rows, "hcc_code string, hcc_hierarchy_group string, hcc_hierarchy_group_rank int, gap_status string, hcc_type string, suspect_hcc_flag int").selectExpr(
        "*", "'a' AS person_id", "'p' AS payer", "'s' AS data_source", "2024 AS collection_year", f"'{V28}' AS model_version", "'CNA' AS risk_model_code", "1 AS recapturable_flag",
        "'payer' AS hcc_source", "1 AS eligible_bene_flag", "hcc_code AS gap_hcc_code", "cast(null AS string) AS closing_hcc_code", "cast(null AS string) AS best_current_year_hcc_code")


def test_a_category_keeps_one_gap(spark):
    eligible = spark.createDataFrame([("a", "p", "s", 2024), ("a", "p", "s", 2024)], f"{MEMBER}, collection_year int")
    gaps = classified(spark, [
        ("263", "heart", 7, "closed", "coded", 0), ("263", "vascular", 1, "open", "coded", 0),  # one group closes it
        ("264", "heart", 8, "open", "coded", 0), ("264", "lung", 2, "open", "coded", 0),  # the group where it ranks best
        ("37", "diabetes", 3, "closed", "suspect", 1), ("37", "diabetes", 3, "open", "coded", 0),  # billed before suspected
        ("38", "diabetes", 4, "new", "captured", 1), ("38", "diabetes", 4, "open", "captured", 0),  # certain before suspected
        ("1", rc.NO_HIERARCHY, 1, "new", "coded", 0)])
    resolved = rc.resolve_gaps(gaps, eligible)
    found = {r.hcc_code: (r.hcc_hierarchy_group, r.gap_status, r.hcc_type, r.payment_year, r.filtered_by_hierarchy_flag) for r in resolved.collect()}
    assert found == {"263": ("heart", "closed", "coded", 2025, 0), "264": ("lung", "open", "coded", 2025, 0), "37": ("diabetes", "open", "coded", 2025, 0),
                     "38": ("diabetes", "open", "captured", 2025, 1), "1": (rc.NO_HIERARCHY, "new", "coded", 2025, 0)}
    assert resolved.count() == 5
    assert sorted(r.hcc_code for r in rc.gap_status(resolved).collect()) == ["1", "263", "264", "37"]
    assert rc.resolve_gaps(gaps, eligible.where("collection_year = 2023")).count() == 0


def test_claims_count_with_an_eligible_line_and_a_diagnosis(spark):
    """Lines and diagnoses of a claim are not paired, as only their claims are asked for."""
    claims = [("a", "p", "both"), ("a", "p", "both"), ("a", "p", "line only"), (None, "p", "no person"), ("a", None, "no payer"), ("b", "p", "other member")]
    lines = spark.createDataFrame(claims, "person_id string, payer string, claim_id string").selectExpr("*", "'s' AS data_source")
    codes = [("a", "p", "both", "icd-10-cm", "E119"), ("a", "p", "both", "icd-10-cm", "I10"), ("a", "p", "line only", "ICD-10-CM", "E119"), (None, "p", "no person", "icd-10-cm", "E119"),
             ("a", None, "no payer", "icd-10-cm", "E119"), ("a", "p", "other member", "icd-10-cm", "E119"), ("a", "p", "diagnosis only", "icd-10-cm", "E119")]
    conditions = spark.createDataFrame(codes, "person_id string, payer string, claim_id string, code_system string, normalized_code string").selectExpr("*", "'s' AS data_source")
    found = dx.eligible_claims(lines, conditions)
    assert [tuple(r) for r in found.collect()] == [("a", "p", "s", "both")]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
