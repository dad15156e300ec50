"""Collection periods and member enrollment segments.

A member is ``(person_id, payer, data_source)``. Enrollment is reduced to one
row per member and payment year in a single aggregation (the span that
supplies status codes, and a 24-bit mask of covered months). Within a year only the
derived enrollment status varies by cutoff, so a member year becomes one row, or two, each
a *state* that holds at a list of ``cutoffs``, the end dates of windows with one start. Its own end date is the first of them.
All that follows works on states, and ``at_each_cutoff`` repeats the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MEMBER, age_band, dual_status, floor_years, nulls_last_key

SPAN_CODES = [
    "original_reason_entitlement_code", "dual_status_code", "medicare_status_code",
    "enrollment_status", "long_term_institutional_flag", "institutional_snp_flag",
]
SPAN_COLUMNS = ["person_id", "payer", "enrollment_start_date", "enrollment_end_date",
                *SPAN_CODES, "data_source"]


def collection_periods(medical_claim: DataFrame) -> DataFrame:
    """One cumulative collection window per month spanned by the claims.

    From January of the year of the earliest ``claim_end_date`` through the
    month of the latest, over all sources. The result has at most twelve rows
    per calendar year between the two dates, so it is always safe to
    broadcast.
    """
    bounds = medical_claim.agg(F.min("claim_end_date").alias("lo"),
                               F.max("claim_end_date").alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                             F.trunc("hi", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return months.select(
        (F.year("m") + 1).cast("int").alias("payment_year"),
        F.year("m").cast("int").alias("collection_year"),
        F.make_date(F.year("m"), F.lit(1), F.lit(1)).alias("collection_start_date"),
        F.last_day("m").alias("collection_end_date"),
    )


def medicare_eligibility(eligibility: DataFrame) -> DataFrame:
    """Medicare or unlabelled spans, without payer_type and without repeats.

    Spans are dealt out by person before they become a row for each year, so that years, ages and
    segments are worked out where they lie. The number of parts is fixed, as spans are small beside what comes of them.
    """
    keep = (F.lower("payer_type") == "medicare") | F.col("payer_type").isNull()
    parts = int(eligibility.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return eligibility.where(keep).select(*SPAN_COLUMNS).repartition(parts, "person_id", "data_source").distinct()


def _window_bounds(py: str = "payment_year"):
    start = F.make_date(F.col(py) - 1, F.lit(1), F.lit(1))
    end = F.make_date(F.col(py), F.lit(12), F.lit(31))
    return start, end


def enrollment_spans_by_year(spans: DataFrame, periods: DataFrame) -> DataFrame:
    """Spans that touch each payment year's two-year window, clipped to it.

    The payment years are a handful of rows, so this is a broadcast
    nested-loop join that streams the spans once. Input spans are distinct
    and each pairs with distinct years, so the output is distinct.
    """
    years = F.broadcast(periods.select("payment_year").distinct())
    w_start, w_end = _window_bounds()
    joined = spans.join(
        years,
        (F.col("enrollment_start_date") <= w_end)
        & (F.col("enrollment_end_date").isNull() | (F.col("enrollment_end_date") >= w_start)),
    )
    return joined.select(
        *SPAN_COLUMNS, "payment_year",
        F.greatest("enrollment_start_date", w_start).alias("clipped_start_date"),
        F.least(F.coalesce("enrollment_end_date", w_end), w_end).alias("clipped_end_date"),
    )


def member_years(spans_by_year: DataFrame) -> DataFrame:
    """One row per member and payment year: the status span and covered months.

    The status span is the open span if any, then the latest end, then the
    latest start, then the codes ascending with nulls last. Covered months
    are the distinct months of the two-year window that some clipped span
    touches, computed as ``bit_count(bit_or(mask))`` so overlapping and
    repeated spans never count twice. Both are map-side combinable.
    """
    first = "((year(clipped_start_date) - payment_year + 1) * 12 + month(clipped_start_date) - 1)"
    last = "((year(clipped_end_date) - payment_year + 1) * 12 + month(clipped_end_date) - 1)"
    mask = F.expr(
        f"CASE WHEN clipped_end_date >= clipped_start_date "
        f"THEN shiftleft(1L, {last} + 1) - shiftleft(1L, {first}) ELSE 0L END")
    order_key = F.struct(
        F.col("enrollment_end_date").isNotNull(),
        -F.datediff("enrollment_end_date", F.lit("1970-01-01").cast("date")),
        -F.datediff("enrollment_start_date", F.lit("1970-01-01").cast("date")),
        *nulls_last_key(*SPAN_CODES),
    )
    payload = F.struct("enrollment_start_date", "enrollment_end_date", *SPAN_CODES)
    agg = (spans_by_year
           .groupBy(*MEMBER, "payment_year")
           .agg(F.min_by(payload, order_key).alias("span"),
                F.bit_or(mask).alias("month_mask")))
    return agg.select(
        *MEMBER, "payment_year",
        *[F.col(f"span.{c}").alias(c) for c in ["enrollment_start_date", "enrollment_end_date",
                                                 *SPAN_CODES]],
        F.bit_count("month_mask").cast("int").alias("covered_months"),
    )


def latest_eligibility(years: DataFrame) -> DataFrame:
    return years.select(*MEMBER, "payment_year", "enrollment_start_date", "enrollment_end_date",
                        *SPAN_CODES)


def covered_months(years: DataFrame) -> DataFrame:
    return years.select(*MEMBER, "payment_year", "covered_months")


def kept_cutoffs(df: DataFrame) -> list[str]:
    """The name of the list of cutoffs, if ``df`` has states and not a row for each cutoff."""
    return [c for c in df.columns if c == "cutoffs"]


def with_cutoffs(df: DataFrame, cutoffs: Column) -> DataFrame:
    """States that hold at ``cutoffs``, an ascending list."""
    return df.withColumn("cutoffs", cutoffs).withColumn("collection_end_date", F.col("cutoffs")[0])


def at_each_cutoff(states: DataFrame) -> DataFrame:
    """States repeated for each of their cutoffs; other rows as they are."""
    if not kept_cutoffs(states):
        return states
    return states.withColumn("collection_end_date", F.explode("cutoffs")).drop("cutoffs")


def at_last_cutoff(states: DataFrame) -> DataFrame:
    """States at the last of their own cutoffs."""
    return states.withColumn("collection_end_date", F.element_at("cutoffs", -1)).drop("cutoffs")


def _with_status(years: DataFrame, periods: DataFrame) -> DataFrame:
    """Member years by enrollment status; a null payer never finds coverage.

    A status that is not given is New at cutoffs in later months than the number of months covered.
    """
    cutoffs = periods.groupBy("payment_year", "collection_start_date").agg(F.array_sort(F.collect_list("collection_end_date")).alias("year_cutoffs"))
    cm = F.when(F.col("payer").isNotNull(), F.col("covered_months"))
    given = F.col("enrollment_status")
    new = lambda c: given.isNull() & (cm.isNull() | (cm < F.month(c)))
    states = F.array(F.struct(F.filter("year_cutoffs", new).alias("at"), F.lit("New").alias("status")),
                     F.struct(F.filter("year_cutoffs", lambda c: ~new(c)).alias("at"), F.coalesce(given, F.lit("Continuing")).alias("status")))
    rows = years.join(F.broadcast(cutoffs), "payment_year").withColumn("state", F.explode(F.filter(states, lambda s: F.size(s["at"]) > 0)))
    rows = rows.withColumns({"covered_months": cm, "enrollment_status_default": given.isNull() & cm.isNull(), "enrollment_status": F.col("state.status")})
    return with_cutoffs(rows, F.col("state.at")).drop("state", "year_cutoffs")


def member_enrollment_status(years: DataFrame, periods: DataFrame) -> DataFrame:
    """New or Continuing per member and cutoff, with the default flag."""
    out = at_each_cutoff(_with_status(years, periods))
    return out.select(*MEMBER, "payment_year", "collection_end_date", "covered_months",
                      "enrollment_status", "enrollment_status_default")


def patients_with_birth(patient: DataFrame) -> DataFrame:
    """One patient row per person and source with a known birth date.

    Rows sharing ``(person_id, data_source)`` are copies, so any one stands
    for all of them.
    """
    return (patient.where(F.col("birth_date").isNotNull())
            .dropDuplicates(["person_id", "data_source"])
            .select("person_id", "data_source", "sex", "birth_date"))


def _with_age(years: DataFrame, patient: DataFrame) -> DataFrame:
    pats = patients_with_birth(patient)
    joined = years.join(pats, ["person_id", "data_source"])
    feb1 = F.make_date(F.col("payment_year"), F.lit(2), F.lit(1))
    return joined.withColumn("payment_year_age", floor_years(F.datediff(feb1, "birth_date")))


def _segment_rows(years: DataFrame, patient: DataFrame, periods: DataFrame) -> DataFrame:
    aged = _with_age(years, patient)
    rows = _with_status(aged, periods)
    return rows.withColumn("age_group", age_band("payment_year_age", "enrollment_status",
                                                 "original_reason_entitlement_code"))


def member_age_band(years: DataFrame, patient: DataFrame, periods: DataFrame) -> DataFrame:
    """Age on 1 February of the payment year and the age band, per cutoff."""
    return at_each_cutoff(_segment_rows(years, patient, periods)).select(
        *MEMBER, "payment_year", "collection_end_date", "enrollment_status",
        "payment_year_age", "age_group")


def _segment_columns(df: DataFrame) -> DataFrame:
    orec_code = F.col("original_reason_entitlement_code")
    status_code = F.col("medicare_status_code")
    age = F.col("payment_year_age")
    aged = (orec_code == "0") | (orec_code.isNull() & status_code.isin("10", "11", "31"))
    known = orec_code.isin("1", "2", "3") | (orec_code.isNull() & (status_code.isin("20", "21") | status_code.isNull()))
    orec = F.when(aged | (known & (age >= 65)), "Aged").when(known, "Disabled")
    orig_dis = F.when((age >= 65) & ((orec_code == "1")
                                     | (orec_code.isNull() & status_code.isin("20", "21"))),
                      "Yes").otherwise("No")
    dual = dual_status("dual_status_code")
    ltf = F.col("long_term_institutional_flag")
    institutional = F.when((ltf == 1) | (F.col("enrollment_status") == "Institutional"),
                           "Yes").otherwise("No")
    gender = (F.when(F.col("sex") == "female", "Female").when(F.col("sex") == "male", "Male"))
    return df.select(
        *MEMBER, "payment_year", "collection_start_date", "collection_end_date",
        "enrollment_status", gender.alias("gender"), "age_group",
        F.when(dual.isin("Full", "Partial"), "Yes").otherwise("No").alias("medicaid_status"),
        dual.alias("dual_status"), orec.alias("orec"),
        orig_dis.alias("originally_disabled"), institutional.alias("institutional_status"),
        "institutional_snp_flag", "enrollment_status_default",
        F.col("dual_status_code").isNull().alias("medicaid_dual_status_default"),
        ((orec_code == "2") | (orec_code.isNull() & (status_code.isNull() | (status_code == "31"))))
        .alias("orec_default"),
        F.coalesce(ltf.isNull() & (F.col("enrollment_status") != "Institutional"), F.lit(False))
        .alias("institutional_status_default"),
        "payment_year_age", "original_reason_entitlement_code", "cutoffs",
    )


def member_segments(years: DataFrame, patient: DataFrame, periods: DataFrame) -> DataFrame:
    """The full scoring segment of each member's states."""
    return _segment_columns(_segment_rows(years, patient, periods))


SEGMENT_OUTPUT = [
    *MEMBER, "payment_year", "collection_end_date", "enrollment_status", "gender", "age_group",
    "medicaid_status", "dual_status", "orec", "originally_disabled", "institutional_status",
    "institutional_snp_flag", "enrollment_status_default", "medicaid_dual_status_default",
    "orec_default", "institutional_status_default",
]


def member_months_by_year(member_month: DataFrame) -> DataFrame:
    """Distinct enrolled months per member and calendar year.

    The months of a year are bits of one number, so that a member's year is one small row before
    anything is moved. Texts that are not of the form ``yyyyMM`` are counted as they stand.
    """
    text = F.col("year_month")
    regular = F.coalesce(text.rlike("^[0-9]{4}(0[1-9]|1[0-2])$"), F.lit(False))
    rows = member_month.select(*MEMBER, F.expr("try_cast(substring(year_month, 1, 4) AS INT)").alias("year"), F.when(~regular, text).alias("other"),
                               F.when(regular, F.expr("shiftleft(1, try_cast(substring(year_month, 5, 2) AS INT))")).otherwise(0).alias("month"))
    masks = rows.groupBy(*MEMBER, "year", "other").agg(F.bit_or("month").alias("months"))
    return masks.groupBy(*MEMBER, "year").agg((F.sum(F.bit_count("months")) + F.count("other")).alias("member_months"))


def continuous_enrollment_spans(spans: DataFrame) -> DataFrame:
    """Merge each member's spans into maximal continuous spans of coverage.

    A span joins the previous island when it starts on or before the day
    after the island's latest end; an open span never ends. Islands are
    found with a running maximum over the member's spans in start order.
    """
    far = F.lit("9999-12-31").cast("date")
    s = (spans.where(F.col("enrollment_end_date").isNull()
                     | (F.col("enrollment_end_date") >= F.col("enrollment_start_date")))
         .select(*MEMBER, F.col("enrollment_start_date").alias("s"),
                 F.coalesce("enrollment_end_date", far).alias("e"),
                 F.col("enrollment_end_date").isNull().alias("open"))
         .distinct())
    w = Window.partitionBy(*MEMBER).orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_end.isNull() | (F.datediff("s", prev_end) > 1), 1).otherwise(0)
    islands = (s.withColumn("new_island", starts)
               .withColumn("island", F.sum("new_island").over(
                   w.rowsBetween(Window.unboundedPreceding, 0))))
    merged = islands.groupBy(*MEMBER, "island").agg(
        F.min("s").alias("span_start_date"), F.max("e").alias("e"), F.max("open").alias("open"),
        F.count(F.lit(1)).alias("span_count"))
    return merged.select(
        *MEMBER, "span_start_date",
        F.when(~F.col("open"), F.col("e")).alias("span_end_date"),
        "span_count")
