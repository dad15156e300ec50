"""Explained scores, worked out by hand on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskspark.operators import diagnoses as dx
from riskspark.operators import evidence as ev
from riskspark.operators import factors as fx
from riskspark.operators import what_if as wi
from riskspark.sources import schemas
from riskspark.sources.value_sets import adjustment_rates

DAY = dt.date
V28 = "HCC-V28"
SEGMENT = {"enrollment_status": "Continuing", "gender": "Female", "age_group": "70-74", "medicaid_status": "No", "dual_status": "Non", "orec": "Aged", "institutional_status": "No"}


@pytest.fixture(scope="module")
def rules(spark):
    """Exclusions, coefficients and rates: 36 excludes 37 although it is worth less, and 37 and 226 make a pair."""
    catalog = spark.createDataFrame([(V28, "36", ["37"]), (V28, "37", []), (V28, "226", [])], "model_version string, hcc_code string, hccs_to_exclude array<string>")
    names = schemas.HCC_COEFFICIENTS.fieldNames()
    rows = [{"factor_set": "disease", "hcc_code": code, "description": f"Condition {code}", "coefficient": value} for code, value in (("36", 0.2), ("37", 0.3), ("226", 0.4))]
    rows.append({"factor_set": "disease_interaction", "hcc_code_1": "37", "hcc_code_2": "226", "description": "Pair", "coefficient": 0.1})
    rows = [{**SEGMENT, "gender": None, "age_group": None, "model_version": V28, "factor_type": "Disease", **r} for r in rows]
    coefficients = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.HCC_COEFFICIENTS)
    return dx.exclusion_maps(catalog), fx.factor_lookup(coefficients), adjustment_rates(spark, [(V28, 2026, "1.000", "0.000", "1.00")])


def members(spark, people):
    """Demographic rows worth 1.0, for payment year 2026 at the end of 2025."""
    df = spark.createDataFrame([(p, "p", "s") for p in people], "person_id string, payer string, data_source string")
    columns = {**SEGMENT, "model_version": V28, "risk_model_code": "CNA", "factor_type": "Demographic", "originally_disabled": "No", **{c: "No" for c in fx.DEFAULT_FLAGS}}
    return df.withColumns({**{c: F.lit(v) for c, v in columns.items()}, "payment_year": F.lit(2026), "coefficient": F.lit(Decimal("1.000000")).cast("decimal(28,6)"),
                           "collection_start_date": F.lit(DAY(2025, 1, 1)), "collection_end_date": F.lit(DAY(2025, 12, 31))})


def test_lift_of_suspects(spark, rules):
    held = spark.createDataFrame([("a", "p", "s", 2026, V28, [(DAY(2025, 3, 1), "37")])],
                                 "person_id string, payer string, data_source string, payment_year int, model_version string, hcc_firsts array<struct<first_date:date,hcc_code:string>>")
    suspects = [("a", "p", V28, "37"), ("a", "p", V28, "36"), ("a", "p", V28, "226"), ("b", "p", V28, "226"), ("b", "p", "HCC-V24", "85"), ("c", "p", V28, "37"), ("a", None, V28, "37")]
    rollup = spark.createDataFrame(suspects, "person_id string, payer string, model_version string, hcc_code string").selectExpr("*", "'s' AS data_source", "'d' AS hcc_description", "'r' AS reason")
    found = wi.suspect_score_lift(fx.rows_with_hccs(members(spark, "ab"), held), rollup, *rules).collect()
    assert {(r.person_id, r.hcc_code): (float(r.payment_risk_score), float(r.score_lift)) for r in found} == {
        ("a", "37"): (1.3, 0.0),  # held already
        ("a", "36"): (1.3, -0.1),  # takes the place of a category worth more
        ("a", "226"): (1.3, 0.5),  # brings a pair with it
        ("b", "226"): (1.0, 0.4)}
    assert len(found) == 4


def test_runout_follows_the_months_in_which_categories_become_known(spark, rules):
    arrivals = spark.createDataFrame([("a", "37", 2, DAY(2025, 2, 1)), ("a", "37", 0, DAY(2026, 1, 1)), ("a", "36", 13, DAY(2025, 5, 1)), ("b", "226", wi.MONTHS, DAY(2025, 5, 1))],
                                     "person_id string, hcc_code string, month int, first_date date").selectExpr("*", "'p' AS payer", "'s' AS data_source", f"'{V28}' AS model_version")
    found = {r.received_through: r for r in wi.score_runout(members(spark, "ab"), arrivals, *rules, 2026).collect()}
    assert len(found) == 24 and {r.scored_members for r in found.values()} == {2}
    total = lambda *day: float(found[DAY(*day)].risk_score_total)
    assert (total(2025, 1, 31), total(2025, 2, 28), total(2025, 3, 31), total(2026, 1, 31), total(2026, 2, 28), total(2026, 12, 31)) == (2.0, 2.0, 2.3, 2.3, 2.2, 2.2)
    assert {float(r.final_risk_score_total) for r in found.values()} == {2.6}
    assert found[DAY(2025, 3, 31)].completion == pytest.approx(2.3 / 2.6)


@pytest.mark.parametrize(("received", "month"), [("2023-05-01", 0), ("2025-01-31", 0), ("2025-02-01", 1), ("2026-12-31", 23), ("2027-01-01", 24), (None, 24)])
def test_month_received(spark, received, month):
    assert spark.range(1).select(wi.month_received(F.lit(received).cast("date"), 2026)).first()[0] == month


def test_evidence_of_paid_categories(spark):
    paid = spark.createDataFrame([("a", "36", Decimal("0.2")), ("a", "226", Decimal("0.4"))], "person_id string, hcc_code string, coefficient decimal(28,6)").selectExpr(
        "*", "'p' AS payer", "'s' AS data_source", "2026 AS payment_year", "date'2025-12-31' AS collection_end_date", f"'{V28}' AS model_version")
    codes = spark.createDataFrame([(2026, "E1", V28, "36"), (2026, "E2", V28, "37"), (2026, "I1", V28, "226")], "payment_year int, diagnosis_code string, model_version string, hcc_code string")
    line = lambda claim, number, code, day=DAY(2025, 4, 1): ("a", "p", "s", claim, number, code, day, 2025, None)
    lines = [line("c1", "1", "E1"), line("c1", "1", "E1"), line("c1", "2", "E1"), line("c2", "1", "E1"), line("c3", "1", "E2"), line("c3", "1", "I1"), line("c4", "1", "I1", DAY(2026, 1, 1))]
    diagnoses = spark.createDataFrame(lines, "person_id string, payer string, data_source string, claim_id string, claim_line_number string, diagnosis_code string, service_date date, collection_year int, rendering_npi string")
    found = ev.payment_hcc_evidence(paid, diagnoses, codes).collect()
    # c3's E2 stands for the category that 36 replaced, and c4 came after the cutoff
    assert sorted((r.hcc_code, r.claim_id, r.claim_line_number, r.claim_count) for r in found) == [("226", "c3", "1", 1), ("36", "c1", "1", 2), ("36", "c1", "2", 2), ("36", "c2", "1", 2)]


def test_reconciliation(spark):
    official = spark.createDataFrame([("a", "CNA", 1.234, 1.157, 1, 0, None, 1), ("a", "CNA", 1.234, 1.157, 1, 0, None, 1), ("b", "CFA", None, 2.0, 0, 0, 0, 0), ("c", "CNA", 1.0, 1.0, 1, 0, 0, 0)],
                                     "person_id string, risk_model_code string, raw_score double, normalized_score double, hcc36 int, hcc37 int, hcc226 int, hcc37_hcc226 int").selectExpr("*", "'p' AS payer", "null AS data_source")
    ours = {"a": [("member", "scored", "1"), ("result", "risk_model_code", "CNA"), ("score", "raw_score", "1.234000"), ("score", "normalized_score", "1.156000"),  # rounded in parts
                  ("category", "37", "1"), ("category", "226", "1")],
            "b": [("member", "scored", "1"), ("result", "risk_model_code", "CNA"), ("score", "raw_score", "3.000000"), ("score", "normalized_score", "2.002000")],
            "d": [("member", "scored", "1"), ("category", "37", "1")]}
    computed = spark.createDataFrame([(p, *x) for p, items in ours.items() for x in items], "person_id string, subject string, item string, computed string").selectExpr("*", "'p' AS payer", "cast(null AS string) AS data_source")
    found = ev.score_reconciliation(computed, ev.official_items(official.withColumn("data_source", F.lit(None).cast("string")))).collect()
    assert sorted((r.person_id, r.subject, r.item, r.difference) for r in found) == [
        ("a", "category", "36", "only official"), ("a", "category", "37", "only computed"), ("a", "interaction", "37_226", "only official"),
        ("b", "result", "risk_model_code", "differs"), ("b", "score", "normalized_score", "differs"), ("c", "member", "scored", "only official"), ("d", "member", "scored", "only computed")]


def test_change_drivers(spark):
    factor = lambda person, year, name, value: (person, year, name, Decimal(value))
    factors = spark.createDataFrame([factor("a", 2025, "old", "0.5"), factor("a", 2025, "both", "0.2"), factor("a", 2026, "both", "0.3"), factor("a", 2026, "new", "0.4"),
                                     factor("a", 2026, "new", "0.4"), factor("b", 2026, "new", "0.4"), factor("a", 2024, "old", "9")],
                                    "person_id string, payment_year int, risk_factor_description string, coefficient decimal(28,6)").selectExpr(
        "*", "cast(null AS string) AS payer", "'s' AS data_source", f"'{V28}' AS model_version", "'Disease' AS factor_type")
    rates = adjustment_rates(spark, [(V28, 2025, "1.000", "0.000", "1.00"), (V28, 2026, "2.000", "0.500", "1.00")])
    found = ev.score_change_drivers(factors, factors.select("person_id", "payer", "data_source", "payment_year"), rates, 2026).collect()
    assert {r.risk_factor_description: (r.members_gained, r.members_lost, r.members_kept, r.gained_score, r.lost_score, r.kept_prior_score, r.kept_score) for r in found} == {
        "old": (0, 1, 0, 0.0, 0.5, 0.0, 0.0), "both": (0, 0, 1, 0.0, 0.0, 0.2, pytest.approx(0.075)), "new": (1, 0, 0, pytest.approx(0.2), 0.0, 0.0, 0.0)}


def test_panels_choose_the_provider_seen_most_then_last(spark):
    member = "person_id string, payer string, data_source string"
    annual = spark.createDataFrame([("a", "p", "s", 2026, 1.0), ("b", "p", "s", 2026, 3.0), ("c", "p", "s", 2026, 5.0)], f"{member}, payment_year int, payment_risk_score double")
    visit = lambda person, claim, day, npi: (person, "p", "s", claim, DAY(2025, 1, day), npi)
    lines = spark.createDataFrame([visit("a", "1", 1, "n1"), visit("a", "2", 2, "n1"), visit("a", "3", 9, "n2"), visit("a", "3", 9, "n2"), visit("a", "3", 8, "n2"),
                                   visit("b", "4", 1, "n2"), visit("b", "5", 2, "n1"), visit("b", "6", 2, None)], f"{member}, claim_id string, service_date date, rendering_npi string")
    rollup = spark.createDataFrame([("a", "p", "s"), ("a", "p", "s"), ("c", "p", "s"), ("z", "p", "s")], member)
    found = {r.rendering_npi: (r.panel_members, r.avg_payment_risk_score, r.open_suspects, r.members_with_suspects) for r in ev.provider_panels(annual, lines, rollup).collect()}
    assert found == {"n1": (2, 2.0, 2, 1), None: (1, 5.0, 1, 1)}


def test_factors_are_described(spark, rules):
    excludes, lookup, _ = rules
    held = spark.createDataFrame([("a", "p", "s", 2026, V28, [(DAY(2025, 3, 1), "37"), (DAY(2025, 3, 1), "226")])],
                                 "person_id string, payer string, data_source string, payment_year int, model_version string, hcc_firsts array<struct<first_date:date,hcc_code:string>>")
    ledger = fx.risk_factor_ledger(fx.factor_rows(fx.scored_rows(members(spark, "a"), held, excludes), lookup))
    assert {r.risk_factor_description: float(r.coefficient) for r in ledger.collect()} == {
        "Female, 70-74 Years, Continuing Enrollee, Non-Medicaid, Non Dual, Aged, Non-Institutional": 1.0,
        "Condition 37 (HCC 37)": 0.3, "Condition 226 (HCC 226)": 0.4, "Pair": 0.1}
