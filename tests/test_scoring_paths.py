"""The annual shortcut equals the monthly path, and results do not depend on layout."""

from __future__ import annotations

from riskspark.operators import factors as fx
from riskspark.operators import members as mb
from riskspark.operators import scores as sc
from riskspark.plans import scoring

from .helpers import normalize


def _rows(df):
    return normalize(df.collect())


def test_annual_scores_equal_monthly_path(spark, sf001):
    s = scoring.scoring(spark, sf001)
    for year in (2025, 2026):
        fast = s.annual(year)
        slow = sc.scores_annual(s.monthly, year)
        assert fast.count() > 0
        assert _rows(fast.select(*sc.ANNUAL_OUTPUT)) == _rows(slow.select(*sc.ANNUAL_OUTPUT))


def test_annual_factors_equal_ledger_path(spark, sf001):
    s = scoring.scoring(spark, sf001)
    fast = s.annual_factors(2026)
    slow = sc.risk_factors_annual(s.ledger, 2026)
    assert _rows(fast) == _rows(slow)


def test_scores_do_not_depend_on_partitioning(spark, sf0001):
    a = scoring.scoring(spark, sf0001).annual(2026)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = scoring.scoring(spark, sf0001).annual(2026)
        assert _rows(a) == _rows(b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_annual_scoring_pushes_the_year_to_the_claim_scan(spark, sf0001):
    s = scoring.scoring(spark, sf0001)
    plan = s.annual(2026)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(claim_end_date,2025-01-01)" in plan
    assert "LessThanOrEqual(claim_end_date,2025-12-31)" in plan


def test_members_are_scored_once_for_each_state(spark, sf0001):
    """Scoring every cutoff apart gives the same ledger from many times the rows."""
    s = scoring.scoring(spark, sf0001)
    by_cutoff = fx.scored_rows(mb.at_each_cutoff(s.demographic), s.year_hccs, s.excludes)
    slow = fx.risk_factor_ledger(fx.factor_rows(by_cutoff, s.factor_lookup))
    assert _rows(s.ledger.select(*slow.columns)) == _rows(slow)
    assert s.scored.count() * 3 < by_cutoff.count()


def test_states_stay_small(spark, sf0001):
    """Their cutoffs are plain dates, and only states with several categories carry the exclusion map."""
    s = scoring.scoring(spark, sf0001)
    assert s.segments.schema["cutoffs"].dataType.simpleString() == "array<date>"
    plan = s.scored._jdf.queryExecution().optimizedPlan().toString()
    assert "size(hcc_firsts" in plan
