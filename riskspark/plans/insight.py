"""Jobs that explain scores and rank what to do about them: audits, outreach and reconciliation."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MEMBER
from ..operators import diagnoses as dx
from ..operators import evidence as ev
from ..operators import factors as fx
from ..operators import scores as sc
from ..operators import what_if as wi
from ..session import ensure_checkpoint_dir
from ..sources.value_sets import V28
from .scoring import DEFAULT_PAYMENT_YEAR, scoring
from .suspecting import DEFAULT_AS_OF, suspecting


def payment_hcc_evidence(spark: SparkSession, root: str, payment_year: int = DEFAULT_PAYMENT_YEAR) -> DataFrame:
    """For payment audits: the claim lines and diagnoses behind each category paid in an annual score."""
    ensure_checkpoint_dir(spark)
    s = scoring(spark, root)
    scored = fx.scored_rows(s.latest_demographic(payment_year), s.year_hccs_for(payment_year), s.excludes)
    lines = dx.eligible_claim_lines(s.inputs.medical_claim, s.cpt, s.periods, collection_year=payment_year - 1, also=("rendering_npi",))
    return ev.payment_hcc_evidence(fx.family(scored, s.factor_lookup, "disease"), lines.join(dx.icd_diagnoses(s.inputs.conditions), [*MEMBER, "claim_id"]), s.hcc_map)


def suspect_score_lift(spark: SparkSession, root: str, payment_year: int = DEFAULT_PAYMENT_YEAR, as_of_date: str = DEFAULT_AS_OF) -> DataFrame:
    """What each open suspect would add to its member's annual payment score if it were billed."""
    s = scoring(spark, root)
    rows = fx.rows_with_hccs(s.latest_demographic(payment_year), s.year_hccs_for(payment_year))
    return wi.suspect_score_lift(rows, suspecting(spark, root, as_of_date).rollup, s.excludes, s.factor_lookup, s.rates).select(
        *MEMBER, "payment_year", "model_version", "hcc_code", "hcc_description", "reason", "payment_risk_score", "payment_risk_score_if_billed", "score_lift")


def provider_panel_risk(spark: SparkSession, root: str, payment_year: int = DEFAULT_PAYMENT_YEAR, as_of_date: str = DEFAULT_AS_OF) -> DataFrame:
    """Each provider's panel of scored members, its average payment score and open suspects."""
    s = scoring(spark, root)
    lines = s.inputs.medical_claim.where(dx.in_service_year(payment_year - 1)).select(
        *MEMBER, "claim_id", "rendering_npi", F.coalesce("claim_end_date", "claim_start_date").alias("service_date"))
    return ev.provider_panels(s.annual(payment_year), lines, suspecting(spark, root, as_of_date).rollup)


def risk_score_change_drivers(spark: SparkSession, root: str, payment_year: int = DEFAULT_PAYMENT_YEAR) -> DataFrame:
    """Why payment scores moved since last year: gained, lost and repriced factors per payer."""
    s = scoring(spark, root)
    years = (payment_year - 1, payment_year)
    factors = reduce(DataFrame.unionByName, [s.annual_factors(y) for y in years])
    # who has a demographic row at a rated version has a score
    scored = reduce(DataFrame.unionByName, [s.latest_demographic(y).select(*MEMBER, "payment_year") for y in years])
    return ev.score_change_drivers(factors, scored, s.rates, payment_year)


def risk_score_runout(spark: SparkSession, root: str, payment_year: int = DEFAULT_PAYMENT_YEAR) -> DataFrame:
    """How complete each payer's scores were as claims came in, month end by month end."""
    s = scoring(spark, root)
    received = s.inputs.claim_receipt.groupBy("claim_id", "data_source").agg(F.min("received_date").alias("received"))
    lines = dx.eligible_claim_lines(s.inputs.medical_claim, s.cpt, s.periods, distinct=False, collection_year=payment_year - 1)
    claims = dx.claim_dates(lines).join(received, ["claim_id", "data_source"], "left")
    coded = claims.join(dx.icd_diagnoses(s.inputs.conditions), [*MEMBER, "claim_id"]).withColumn("payment_year", F.lit(payment_year))
    arrivals = coded.join(s.hcc_map, ["payment_year", "diagnosis_code"]).groupBy(
        *MEMBER, "model_version", "hcc_code", wi.month_received(F.col("received"), payment_year).alias("month")).agg(F.min("service_date").alias("first_date"))
    return wi.score_runout(s.latest_demographic(payment_year), arrivals, s.excludes, s.factor_lookup, s.rates, payment_year)


def score_reconciliation(spark: SparkSession, root: str, payment_year: int = DEFAULT_PAYMENT_YEAR, model_version: str = V28, results: str | None = None) -> DataFrame:
    """Where our scores, categories and interactions differ from an outside run's result file.

    ``results`` is that file, ``official_scores`` among the tables if not given. Compared are who is
    scored, the model code, the raw and the normalized score, the paid categories and the pairs.
    """
    s = scoring(spark, root)
    demo = s.latest_demographic(payment_year).where(F.col("model_version") == model_version)
    # a row a member, read for its scores, categories and pairs
    scored = fx.scored_rows(demo, s.year_hccs_for(payment_year), s.excludes).persist()
    factors = fx.factor_rows(scored, s.factor_lookup)
    total = (factors.join(F.broadcast(s.rates), ["model_version", "payment_year"])  # a row a version and year
             .groupBy(*MEMBER, "risk_model_code", "normalization_factor").agg(F.sum("coefficient").alias("raw")))
    text = lambda c: c.cast(sc.SCORE).cast("string")
    item = lambda subject, name, value: F.struct(F.lit(subject).alias("subject"), F.lit(name).alias("item"), value.alias("computed"))
    results_of = F.array(item("member", "scored", F.lit("1")), item("result", "risk_model_code", F.col("risk_model_code")), item("score", "raw_score", text(F.col("raw"))),
                         item("score", "normalized_score", text(F.round(F.col("raw").cast("decimal(18,6)") / F.col("normalization_factor"), 3))))
    one = F.lit("1").alias("computed")
    categories = scored.select(*MEMBER, F.lit("category").alias("subject"), F.explode("hccs").alias("item"), one)
    pairs = factors.where("family = 'disease_interaction'").select(*MEMBER, F.lit("interaction").alias("subject"), F.concat_ws("_", "hcc_code_1", "hcc_code_2").alias("item"), one)
    computed = total.select(*MEMBER, F.inline(results_of)).unionByName(categories).unionByName(pairs).distinct()
    official = spark.read.parquet(results or os.path.join(root, "official_scores.parquet"))
    return ev.score_reconciliation(computed, ev.official_items(official))
