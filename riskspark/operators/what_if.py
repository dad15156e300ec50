"""What-if scoring: a member's payment score under other sets of condition categories.

Each member's row is copied once for each alternative, with its own list of
categories, and all copies are scored together by the ordinary rules. One pass over
the claims therefore answers what any number of changes would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MEMBER, SCORE, round3
from . import factors as fx
from . import scores as sc
from .diagnoses import hcc_sets

#: Months in which claims for a payment year's score are watched: its collection year and the year itself.
MONTHS = 24


def payment_scores(rows: DataFrame, excludes: DataFrame, lookup: DataFrame, rates: DataFrame) -> DataFrame:
    """Return (person_id, payer, data_source, payment_year, alternative, payment_risk_score).

    ``rows`` are those of ``factors.rows_with_hccs`` at one cutoff a member, with a column
    ``alternative`` of any type; each of a member's alternatives has a row for every model version.
    """
    apart = rows.withColumn("person_id", F.struct("person_id", "alternative"))  # each is scored as a member of its own
    ledger = fx.risk_factor_ledger(fx.factor_rows(hcc_sets(apart, excludes), lookup))
    by_type = (sc.adjusted_risk_scores(sc.raw_risk_scores(ledger), rates)
               .groupBy(*MEMBER, "payment_year", "factor_type").agg(round3(F.sum("payment_risk_score")).alias("score")))
    total = by_type.groupBy(*MEMBER, "payment_year").agg(F.sum("score").cast(SCORE).alias("payment_risk_score"))
    return total.select("person_id.person_id", "payer", "data_source", "payment_year", "person_id.alternative", "payment_risk_score")


def suspect_score_lift(rows: DataFrame, rollup: DataFrame, excludes: DataFrame, lookup: DataFrame, rates: DataFrame) -> DataFrame:
    """What each open suspect would add to its member's payment score if it were billed.

    ``rows`` are those of ``factors.rows_with_hccs`` at the cutoff of the annual score. Suspects are
    added one at a time, as if diagnosed at the start of the collection year, and each is compared
    with the member's row without any. Suspects of versions without a rate that year are left out.
    """
    suspect = F.struct("model_version", "hcc_code", "hcc_description", "reason")
    rated = rates.join(rows.select("payment_year").distinct(), "payment_year", "left_semi").select("model_version").distinct()
    suspects = rollup.join(rated, "model_version", "left_semi").groupBy(*MEMBER).agg(F.collect_set(suspect).alias("suspects"))
    nothing = F.slice("suspects", 1, 0)
    each = rows.join(suspects, MEMBER).withColumn("alternative", F.explode(F.concat(F.array(F.lit(None)), F.coalesce("suspects", nothing)))).drop("suspects")
    added = F.array(F.struct(F.col("collection_start_date").alias("first_date"), F.col("alternative.hcc_code").alias("hcc_code")))
    firsts = F.when(F.col("alternative.model_version") == F.col("model_version"), F.concat("hcc_firsts", added)).otherwise(F.col("hcc_firsts"))
    scores = payment_scores(each.withColumn("hcc_firsts", firsts), excludes, lookup, rates)
    without = F.max(F.when(F.col("alternative").isNull(), F.col("payment_risk_score"))).over(Window.partitionBy(*MEMBER, "payment_year"))
    return scores.withColumn("without", without).where("alternative is not null").select(
        *MEMBER, "payment_year", "alternative.*", F.col("without").alias("payment_risk_score"), F.col("payment_risk_score").alias("payment_risk_score_if_billed"),
        (F.col("payment_risk_score") - F.col("without")).cast(SCORE).alias("score_lift"))


def month_received(received: Column, payment_year: int) -> Column:
    """Which of the watched months a claim was received by, from 0; ``MONTHS`` if in none of them or never."""
    month = (F.year(received) - (payment_year - 1)) * 12 + F.month(received) - 1
    return F.when(month < MONTHS, F.greatest(month, F.lit(0))).otherwise(MONTHS).cast("int")


def score_runout(demo: DataFrame, arrivals: DataFrame, excludes: DataFrame, lookup: DataFrame, rates: DataFrame, payment_year: int) -> DataFrame:
    """Scores of one payment year, as they would have been from the claims received by each month end.

    ``demo`` has the demographic rows at the cutoff of the annual score. ``arrivals`` has, for each
    member, version, category and month of receipt, the first service date. A member is scored again
    only for months in which some category first becomes known, and the months between repeat that score.
    """
    known = arrivals.groupBy(*MEMBER).agg(F.collect_list(F.struct("model_version", "hcc_code", "first_date", "month")).alias("arrivals"))
    nothing = F.array().cast("array<struct<model_version:string,hcc_code:string,first_date:date,month:int>>")
    rows = demo.join(known, MEMBER, "left").withColumn("arrivals", F.coalesce("arrivals", nothing))
    in_time = F.filter("arrivals", lambda x: x["first_date"] <= F.col("collection_end_date"))
    rows = rows.withColumn("arrivals", in_time)
    codes = F.array_distinct(F.transform("arrivals", lambda x: F.struct(x["model_version"], x["hcc_code"])))
    rows = rows.withColumn("codes", codes)
    first_known = F.expr("transform(codes, c -> array_min(transform(filter(arrivals, x -> x.model_version = c.model_version AND x.hcc_code = c.hcc_code), x -> x.month)))")
    rows = rows.withColumn("alternative", F.explode(F.array_distinct(F.concat(F.array(F.lit(0)), first_known))))
    held = F.expr("transform(filter(arrivals, x -> x.month <= alternative AND x.model_version = model_version), x -> named_struct('first_date', x.first_date, 'hcc_code', x.hcc_code))")
    scores = payment_scores(rows.withColumn("hcc_firsts", held).drop("arrivals", "codes"), excludes, lookup, rates)

    # what each month changes, summed over members, gives every month's total by a running sum
    steps = Window.partitionBy(*MEMBER).orderBy("alternative")
    change = F.col("payment_risk_score") - F.coalesce(F.lag("payment_risk_score").over(steps), F.lit(0).cast(SCORE))
    changes = scores.withColumn("change", change).groupBy("payer", "data_source", F.col("alternative").alias("month")).agg(
        F.sum("change").alias("change"), F.count(F.when(F.col("alternative") == 0, 1)).alias("members"))
    payers = changes.groupBy("payer", "data_source").agg(
        F.sum("members").alias("scored_members"), F.sum("change").cast(SCORE).alias("final_risk_score_total"), F.collect_list(F.struct("month", "change")).alias("changes"))
    months = payers.withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(MONTHS - 1))))
    total = F.aggregate(F.filter("changes", lambda x: x["month"] <= F.col("month")), F.lit(0).cast("decimal(38,6)"), lambda a, x: (a + x["change"]).cast("decimal(38,6)"))
    through = F.last_day(F.add_months(F.make_date(F.lit(payment_year - 1), F.lit(1), F.lit(1)), F.col("month")))
    return months.withColumn("total", total.cast(SCORE)).select(
        "payer", "data_source", F.lit(payment_year).alias("payment_year"), through.alias("received_through"), "scored_members", F.col("total").alias("risk_score_total"),
        "final_risk_score_total", F.try_divide(F.col("total").cast("double"), F.col("final_risk_score_total").cast("double")).alias("completion"))
