"""How jobs are carried out where that decides whether they scale: what is moved, and what a task must hold."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from riskspark.operators import diagnoses as dx
from riskspark.plans import scoring

CLAIM = "person_id string, payer string, data_source string, claim_id string"
DAY = dt.date(2025, 3, 1)


def _plan(df, mode: str = "formatted") -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode)
    return text.getvalue()


@contextlib.contextmanager
def _settings(spark, **values):
    before = {k: spark.conf.get(k) for k in (f"spark.sql.{name.replace('_', '.')}" for name in values)}
    for key, value in zip(before, values.values()):
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_java_compiles_the_steps_of_scoring(spark, sf0001):
    # Java runs methods of more than 8000 bytes of code without compiling them
    with _settings(spark, adaptive_enabled="false"):
        text = _plan(scoring.patient_risk_scores_by_factor_type(spark, sf0001), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text)]
    assert sizes and max(sizes) < 8000


def test_only_diagnoses_of_hccs_are_matched_with_claims(spark):
    lines = spark.createDataFrame([("p", "a", "s", "c", DAY, 2025)], f"{CLAIM}, service_date date, collection_year int")
    codes = spark.createDataFrame([("p", "a", "s", "c", "icd-10-cm", code) for code in ("E11", "Z00")],
                                  f"{CLAIM}, code_system string, normalized_code string")
    hccs = spark.createDataFrame([(2026, "E11", "HCC-V28", "37")], "payment_year int, diagnosis_code string, model_version string, hcc_code string")
    out = dx.hcc_first_dates(lines, codes, hccs)
    assert "LeftSemi" in _plan(out)
    assert [(r.hcc_code, r.first_date) for r in out.collect()] == [("37", DAY)]


def test_pairs_of_lines_and_diagnoses_are_not_gathered(spark):
    line = ("p", "a", "s", "c")
    lines = spark.createDataFrame([(*line, n, DAY, 2025) for n in ("1", "1", "2")] + [("p", None, "s", "d", "1", DAY, 2025)],
                                  f"{CLAIM}, claim_line_number string, service_date date, collection_year int")
    codes = spark.createDataFrame([(*line, "icd-10-cm", code) for code in ("E11", "E11", "Z00")] + [("p", None, "s", "d", "icd-10-cm", "E11")],
                                  f"{CLAIM}, code_system string, normalized_code string")
    out = dx.eligible_diagnoses(lines, codes)
    assert "Join" not in _plan(out)
    assert sorted((r.claim_line_number, r.diagnosis_code) for r in out.collect()) == [("1", "E11"), ("1", "Z00"), ("2", "E11"), ("2", "Z00")]
