"""Table refreshes: what they publish, feed switches and repeated runs; coefficient audits and factor texts."""

from __future__ import annotations
from riskspark.plans import recapture, suspecting
from riskspark.plans.scoring import scoring
from riskspark.sources import sinks

from .helpers import normalize


def counts(df):
    rows = df.collect()
    assert len({r.run_id for r in rows}) == 1  # all tables carry one run
    return {r.table_name: r.row_count for r in rows}, rows[0].run_id


def published(spark, out, name):
    return sinks.read_published(spark, out, name).drop("run_at")


def same(df, other):
    return normalize(df.select(*other.columns).collect()) == normalize(other.collect())


def test_suspecting_refresh_without_clinical_feeds(spark, sf0001, scratch_dir):
    full, _ = counts(suspecting.suspecting_mart_refresh(spark, sf0001, out=scratch_dir))
    claims, _ = counts(suspecting.suspecting_mart_refresh(spark, sf0001, out=scratch_dir, clinical_enabled=False))
    assert 0 < claims["suspect_list_all"] < full["suspect_list_all"]
    assert same(published(spark, scratch_dir, "suspect_list_all"), suspecting.suspect_list_claims_only(spark, sf0001))
    assert published(spark, scratch_dir, "suspect_rollup").count() == claims["suspect_rollup"]


def test_recapture_refresh(spark, sf0001, scratch_dir):
    found, _ = counts(recapture.recapture_mart_refresh(spark, sf0001, out=scratch_dir))
    assert min(found.values()) > 0 and len(found) == 5
    assert same(published(spark, scratch_dir, "recapture_rates"), recapture.recapture_rates(spark, sf0001))
