"""Risk scores from the factor ledger.

Arithmetic is exact decimal, rounded half-up to three places where the
model rounds: per factor type and version before summing (so parts are
rounded before the monthly total). Working values use a narrow decimal type
so that Spark never cuts the scale of a division. Rows may stand for one cutoff or
for a state that holds at several (see ``members``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MEMBER, SCORE, WORK, round3
from ..sources.value_sets import V24, V28
from .members import kept_cutoffs

SCORE_COLUMNS = ["v24_risk_score", "v28_risk_score", "blended_risk_score",
                 "normalized_risk_score", "payment_risk_score",
                 "payment_risk_score_weighted_by_months"]
CARRIED = ["risk_model_code", "enrollment_status", "enrollment_status_default", "orec_default"]


def raw_risk_scores(ledger: DataFrame) -> DataFrame:
    """Exact sum of coefficients per member, factor type, version and cutoff."""
    return (ledger.groupBy(*MEMBER, "factor_type", "model_version", "payment_year",
                           "collection_start_date", "collection_end_date", *kept_cutoffs(ledger), *CARRIED)
            .agg(F.sum("coefficient").cast(SCORE).alias("raw_risk_score")))


def adjusted_risk_scores(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Blend-weighted, normalized and coding-adjusted scores.

    Version-years without a rate row are dropped. ``rates`` is the small
    published table and is broadcast.
    """
    j = raw.join(F.broadcast(rates), ["model_version", "payment_year"])
    weighted = (F.col("raw_risk_score").cast(WORK) * F.col("blend_weight")).cast(WORK)
    normalized = F.round(weighted / F.col("normalization_factor"), 3)
    payment = F.round(normalized * (F.lit(1).cast("decimal(1,0)")
                                    - F.col("ma_coding_pattern_adjustment")), 3)
    return j.select(*MEMBER, "factor_type", "model_version", "payment_year",
                    "collection_start_date", "collection_end_date", *kept_cutoffs(raw), *CARRIED,
                    weighted.cast(SCORE).alias("weighted_risk_score"),
                    normalized.cast(SCORE).alias("normalized_risk_score"),
                    payment.cast(SCORE).alias("payment_risk_score"))


def scores_by_factor_type(adjusted: DataFrame, member_months: DataFrame) -> DataFrame:
    """Both versions side by side per member, factor type and cutoff."""
    blended = (adjusted.groupBy(*MEMBER, "factor_type", "payment_year", "collection_start_date",
                                "collection_end_date", *kept_cutoffs(adjusted), *CARRIED)
               .agg(F.max(F.when(F.col("model_version") == V24, F.col("weighted_risk_score")))
                    .alias("v24"),
                    F.max(F.when(F.col("model_version") == V28, F.col("weighted_risk_score")))
                    .alias("v28"),
                    F.sum("weighted_risk_score").alias("blended"),
                    F.sum("normalized_risk_score").alias("normalized"),
                    F.sum("payment_risk_score").alias("payment")))
    mm = member_months.withColumnRenamed("year", "payment_year")
    j = blended.join(mm, [*MEMBER, "payment_year"], "left")
    return j.select(
        *MEMBER, "factor_type", "payment_year", "collection_start_date", "collection_end_date",
        *kept_cutoffs(adjusted), *CARRIED,
        round3("v24").alias("v24_risk_score"), round3("v28").alias("v28_risk_score"),
        round3("blended").alias("blended_risk_score"),
        round3("normalized").alias("normalized_risk_score"),
        round3("payment").alias("payment_risk_score"),
        round3(F.round("payment", 3) * F.col("member_months").cast("decimal(10,0)"))
        .alias("payment_risk_score_weighted_by_months"),
        F.col("member_months").cast("long").alias("member_months"),
    )


BY_FACTOR_TYPE_OUTPUT = [*MEMBER, "factor_type", "payment_year", "collection_start_date",
                         "collection_end_date", *CARRIED, *SCORE_COLUMNS, "member_months"]


def scores_monthly(by_type: DataFrame) -> DataFrame:
    """Scores per member and cutoff: sums of the rounded per-type scores."""
    return (by_type.groupBy(*MEMBER, "payment_year", "collection_start_date",
                            "collection_end_date", *kept_cutoffs(by_type), *CARRIED)
            .agg(*[F.sum(c).cast(SCORE).alias(c) for c in SCORE_COLUMNS],
                 F.max("member_months").alias("member_months")))


MONTHLY_OUTPUT = [*MEMBER, "payment_year", "collection_start_date", "collection_end_date",
                  *CARRIED, *SCORE_COLUMNS, "member_months"]


def at_latest_cutoff(df: DataFrame, payment_year: int) -> DataFrame:
    """Rows of one payment year at each member's own latest cutoff in it."""
    w = Window.partitionBy(*MEMBER)
    one_year = df.where(F.col("payment_year") == payment_year)
    return (one_year.withColumn("_latest", F.max("collection_end_date").over(w))
            .where(F.col("collection_end_date") == F.col("_latest")).drop("_latest"))


def at_latest_cutoff_per_year(df: DataFrame) -> DataFrame:
    """Rows at each member's own latest cutoff in each payment year."""
    w = Window.partitionBy(*MEMBER, "payment_year")
    return (df.withColumn("_latest", F.max("collection_end_date").over(w))
            .where(F.col("collection_end_date") == F.col("_latest")).drop("_latest"))


ANNUAL_OUTPUT = [*MEMBER, "payment_year", *SCORE_COLUMNS, "member_months"]


def scores_annual(monthly: DataFrame, payment_year: int) -> DataFrame:
    return at_latest_cutoff(monthly, payment_year).select(*ANNUAL_OUTPUT)


FACTORS_ANNUAL_OUTPUT = [*MEMBER, "enrollment_status_default", "medicaid_dual_status_default",
                         "orec_default", "institutional_status_default", "factor_type",
                         "risk_factor_description", "coefficient", "model_version",
                         "payment_year"]


def risk_factors_annual(ledger: DataFrame, payment_year: int) -> DataFrame:
    return at_latest_cutoff(ledger, payment_year).select(*FACTORS_ANNUAL_OUTPUT)
