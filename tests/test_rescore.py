"""Late claims rescore the members and years that they touch, and no others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskspark.plans import rescore
from riskspark.plans.scoring import Scoring
from riskspark.sources import sinks
from riskspark.sources.readers import Inputs

from .helpers import normalize


def stored(spark, sf, out, claims, years=(2025, 2026)):
    early = Scoring(Inputs(spark, sf, overrides={"medical_claim": claims}))
    for year in years:
        rescore.store_scores(early, early.annual(year), year, out)
    return {y: sinks.current_path(spark, out, rescore.SCORES, y) for y in years}


def same(df, other):
    return normalize(df.select(*other.columns).collect()) == normalize(other.collect())


def test_late_lines_of_two_years_rescore_both(spark, sf0001, scratch_dir):
    early, late = rescore.claims_received(spark, sf0001, "2025-02-10")
    assert early.count() + late.count() == Inputs(spark, sf0001).medical_claim.count()
    # keep the last day, so that no cutoff moves
    last = Inputs(spark, sf0001).medical_claim.orderBy(F.desc_nulls_last("claim_end_date")).limit(1)
    stored(spark, sf0001, scratch_dir, early.unionByName(last))
    found = rescore.rescore_late_claims(spark, sf0001, late, out=scratch_dir)
    now = Scoring(Inputs(spark, sf0001))
    for year in (2025, 2026):
        assert same(found.where(F.col("payment_year") == year), now.annual(year))
        assert rescore.scored_at(spark, year, scratch_dir) == dt.date(year - 1, 12, 31)


def test_untouched_years_keep_their_files(spark, sf0001, scratch_dir):
    claims = Inputs(spark, sf0001).medical_claim
    before = stored(spark, sf0001, scratch_dir, claims)
    late = claims.where(F.year(F.coalesce("claim_end_date", "claim_start_date")) == 2025).limit(5)
    rescore.rescore_late_claims(spark, sf0001, late, out=scratch_dir)
    assert sinks.current_path(spark, scratch_dir, rescore.SCORES, 2025) == before[2025]
    assert sinks.current_path(spark, scratch_dir, rescore.SCORES, 2026) != before[2026]


def test_a_moved_cutoff_rescores_the_whole_year(spark, sf0001, scratch_dir):
    claims = Inputs(spark, sf0001).medical_claim
    until_june = claims.where(F.coalesce("claim_end_date", "claim_start_date") < "2025-06-15")
    stored(spark, sf0001, scratch_dir, until_june, years=(2026,))
    assert rescore.scored_at(spark, 2026, scratch_dir) == dt.date(2025, 6, 30)
    found = rescore.rescore_late_claims(spark, sf0001, claims.where("false"), out=scratch_dir)
    assert same(found, Scoring(Inputs(spark, sf0001)).annual(2026))
