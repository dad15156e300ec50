"""Rescoring members touched by late claims.

Claims that arrive after a scoring run change only the members and payment
years they touch. ``rescore_late_claims`` scores just those members - every
member feed is semi-joined to the touched persons before any work, while
collection periods still come from all claims - and rewrites only their rows
in the stored annual tables, keeping every other member's row as stored.

Late claims can also move a year's last cutoff, and with it every member's score. Each stored year
therefore comes with a record of the cutoff that it was scored at, which is compared with today's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MEMBER
from ..operators import scores as sc
from ..sources import sinks
from ..sources.readers import Inputs
from .output import materialize, output_root
from .scoring import Scoring

SCORES, RUNS = "patient_risk_scores", "patient_risk_scores_runs"
MEMBER_TABLES = ("patient", "eligibility", "member_month", "medical_claim", "conditions")


def touched_members(late_claims: DataFrame) -> DataFrame:
    """Members and payment years whose claim lines arrived late."""
    year = F.year(F.coalesce("claim_end_date", "claim_start_date")) + 1
    return late_claims.select(*MEMBER, year.cast("int").alias("payment_year")) \
        .where(F.col("payment_year").isNotNull()).distinct()


def last_cutoffs(periods: DataFrame) -> dict[int, dt.date]:
    """The last cutoff of each payment year; a few years at most."""
    return dict(periods.groupBy("payment_year").agg(F.max("collection_end_date")).collect())


def store_scores(s: Scoring, scores: DataFrame, payment_year: int, out: str | None = None) -> DataFrame:
    """Publish a year's annual scores, after a record of the cutoff that they hold for.

    If a run stops between the two writes, the record is newer than the scores, and ``scored_at`` finds none for them.
    """
    run_id = sinks.new_run_id()
    cutoff = last_cutoffs(s.periods).get(payment_year)
    record = s.spark.createDataFrame([(payment_year, cutoff, run_id)], "payment_year int, last_cutoff date, run_id string")
    materialize(record, RUNS, out, run_id, year=payment_year)
    return materialize(scores, SCORES, out, run_id, year=payment_year)


def scored_at(spark: SparkSession, payment_year: int, out: str | None = None) -> dt.date | None:
    """The cutoff that a year's stored scores hold for, if its record belongs to them."""
    root = output_root(spark, out)
    record, scores = (sinks.current_path(spark, root, name, payment_year) for name in (RUNS, SCORES))
    found = spark.read.parquet(record).first() if record and scores else None
    return found.last_cutoff if found and f"/{found.run_id}-" in scores else None


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def rescore_late_claims(spark: SparkSession, root: str, late_claims: DataFrame, out: str | None = None,
                        overrides: dict | None = None) -> DataFrame:
    """Rescore members touched by ``late_claims`` in every stored year, replacing only their rows.

    ``root`` (with ``overrides``) holds the current tables, late lines included. A year whose last cutoff has
    moved since it was stored, or that has no record of it, is rescored whole. Returns all stored annual rows afterwards.
    """
    full = Inputs(spark, root, overrides=overrides)
    everyone = Scoring(full)
    cutoffs = last_cutoffs(everyone.periods)
    touched = touched_members(late_claims).persist()
    years = [y for y in sinks.published_years(spark, output_root(spark, out), SCORES) if y in cutoffs]
    moved = [y for y in years if scored_at(spark, y, out) != cutoffs[y]]
    for year in moved:
        store_scores(everyone, everyone.annual(year), year, out)

    persons = touched.where(F.col("payment_year").isin([y for y in years if y not in moved])).select("person_id", "data_source").distinct()
    subset = {t: full.table(t).join(persons, ["person_id", "data_source"], "left_semi") for t in MEMBER_TABLES}
    some = Scoring(Inputs(spark, root, overrides={**(overrides or {}), **subset}), periods=everyone.periods)
    for (year,) in touched.select("payment_year").distinct().orderBy("payment_year").collect():
        if year in years and year not in moved:
            members = touched.where(F.col("payment_year") == year).select(*MEMBER)
            old = spark.read.parquet(sinks.current_path(spark, output_root(spark, out), SCORES, year))
            fresh = some.annual(year)
            fresh = fresh.join(members, _null_safe(fresh, members, MEMBER), "left_semi")
            kept = old.join(members, _null_safe(old, members, MEMBER), "left_anti")
            store_scores(some, kept.select(*sc.ANNUAL_OUTPUT).unionByName(fresh.select(*sc.ANNUAL_OUTPUT)), year, out)
    touched.unpersist()
    return sinks.read_published(spark, output_root(spark, out), SCORES).drop("run_at")


def claims_received(spark: SparkSession, root: str, since: str) -> tuple[DataFrame, DataFrame]:
    """Split the claim lines into those received before a day and those received from it on, by the intake log.

    Claims that the log does not know, or not the day of, count as received before.
    """
    inputs = Inputs(spark, root)
    late = inputs.claim_receipt.groupBy("claim_id", "data_source").agg(F.min("received_date").alias("received")).where(F.col("received") >= since)
    split = lambda how: inputs.medical_claim.join(late, ["claim_id", "data_source"], how)
    return split("left_anti"), split("left_semi")
