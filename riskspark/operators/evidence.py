"""Where scores come from: claim lines behind paid categories, drivers of change, and comparison with outside results."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MEMBER, SCORE

CATEGORY = ["model_version", "hcc_code"]


def payment_hcc_evidence(paid: DataFrame, diagnoses: DataFrame, hcc_map: DataFrame) -> DataFrame:
    """Return each paid category's claim lines and diagnoses, and on how many claims it rests.

    ``paid`` has a member's disease factors with the cutoff that they count at, ``diagnoses`` the
    eligible diagnoses with rendering_npi. Only diagnoses that map to the category itself support
    it; those of a category that it replaced in the hierarchy do not.
    """
    paid = paid.select(*MEMBER, "payment_year", "collection_end_date", *CATEGORY, "coefficient").distinct()
    coded = diagnoses.withColumn("payment_year", (F.col("collection_year") + 1).cast("int")).join(hcc_map, ["payment_year", "diagnosis_code"])
    lines = (paid.join(coded, [*MEMBER, "payment_year", *CATEGORY]).where("service_date <= collection_end_date")
             .select(*MEMBER, "payment_year", *CATEGORY, "coefficient", "claim_id", "claim_line_number", "diagnosis_code", "service_date", "rendering_npi")
             .distinct().checkpoint())
    # counted apart and joined back, as one member may hold a tenth of all lines
    claims = lines.groupBy(*MEMBER, *CATEGORY).agg(F.countDistinct("claim_id").alias("claim_count"))
    return lines.join(claims, [*MEMBER, *CATEGORY]).select(*lines.columns, "claim_count")


def score_change_drivers(factors: DataFrame, scored: DataFrame, rates: DataFrame, payment_year: int) -> DataFrame:
    """What gained, lost and repriced factors contributed to the change since the year before, per payer.

    ``factors`` are the annual factor rows of both years, ``scored`` the members and years that have a score.
    Only members scored in both years count; null payers are equal.
    """
    now, before = F.col("payment_year") == payment_year, F.col("payment_year") == payment_year - 1
    both = scored.where(now).select(*MEMBER).intersect(scored.where(before).select(*MEMBER))
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"m.{c}")) for c in MEMBER]
    factors = factors.alias("f").join(both.alias("m"), same, "left_semi").join(F.broadcast(rates), ["model_version", "payment_year"])  # a row a version and year
    number = lambda c: F.col(c).cast("double")
    worth = number("coefficient") * number("blend_weight") / number("normalization_factor") * (1 - number("ma_coding_pattern_adjustment"))
    factor = ["payer", "data_source", "model_version", "factor_type", "risk_factor_description"]
    members = factors.withColumn("worth", worth).groupBy("person_id", *factor).agg(
        F.sum(F.when(now, F.col("worth"))).alias("now"), F.sum(F.when(before, F.col("worth"))).alias("before"))
    kinds = {"gained": F.col("before").isNull(), "lost": F.col("now").isNull(), "kept": F.col("now").isNotNull() & F.col("before").isNotNull()}
    total = lambda kind, value: F.coalesce(F.sum(F.when(kinds[kind], F.col(value))), F.lit(0.0))
    return members.groupBy(*factor).agg(
        *[F.count(F.when(test, 1)).alias(f"members_{kind}") for kind, test in kinds.items()], total("gained", "now").alias("gained_score"),
        total("lost", "before").alias("lost_score"), total("kept", "before").alias("kept_prior_score"), total("kept", "now").alias("kept_score")
    ).select("payer", "data_source", F.lit(payment_year).alias("payment_year"), *factor[2:], "members_gained", "members_lost", "members_kept",
             "gained_score", "lost_score", "kept_prior_score", "kept_score")


def official_items(official: DataFrame) -> DataFrame:
    """Return (person_id, payer, data_source, subject, item, official) from a result file of one row a member.

    The flag columns are found by their names: ``hcc37`` is a category, ``hcc37_hcc226`` a pair. A flag
    of 0 says the same as a missing item, so only 1 and null, which says nothing, are returned.
    """
    text = lambda c: F.col(c).cast("string")
    item = lambda subject, name, value: F.struct(F.lit(subject).alias("subject"), F.lit(name).alias("item"), value.alias("official"))
    items = [item("member", "scored", F.lit("1")), item("result", "risk_model_code", text("risk_model_code")),
             *[item("score", c, F.col(c).cast(SCORE).cast("string")) for c in ("raw_score", "normalized_score")]]
    for column in official.columns:
        if flag := re.fullmatch(r"hcc(\w+?)(?:_hcc(\w+))?", column):
            subject = "interaction" if flag[2] else "category"
            items.append(F.when(F.coalesce(F.col(column), F.lit(1)) != 0, item(subject, "_".join(filter(None, flag.groups())), text(column))))
    return official.dropDuplicates(MEMBER).select(*MEMBER, F.inline(F.array_compact(F.array(*items))))


def score_reconciliation(computed: DataFrame, official: DataFrame, tolerance: str = "0.001") -> DataFrame:
    """Return where computed results and those of an outside scoring run differ, one row a difference.

    Both sides have a row for each member and item, with its value as text under ``computed`` and ``official``.
    ``difference`` is "only computed" or "only official" for members, categories and pairs that one side
    lacks, and "differs" for a model code or a score. Scores that are apart by no more than ``tolerance``
    agree: parts rounded before and after they are summed may differ by as much. A null on the official side
    says nothing, so nothing can differ from it. A member whom one side lacks has that one row and no others.
    """
    where = [*MEMBER, "subject", "item"]
    match = [F.col(f"c.{c}").eqNullSafe(F.col(f"o.{c}")) for c in where]
    sides = computed.withColumn("here", F.lit(True)).alias("c").join(official.withColumn("here", F.lit(True)).alias("o"), match, "full_outer")
    rows = sides.select(*[F.coalesce(f"c.{c}", f"o.{c}").alias(c) for c in where], "computed", "official", F.col("c.here").alias("ours"), F.col("o.here").alias("theirs"))
    apart = F.when(F.col("subject") == "score", F.abs(F.col("computed").cast(SCORE) - F.col("official").cast(SCORE)) > F.lit(tolerance).cast(SCORE)) \
        .otherwise(F.col("computed") != F.col("official"))
    difference = (F.when(F.col("theirs") & F.col("official").isNull(), None).when(F.col("theirs").isNull(), "only computed")
                  .when(F.col("ours").isNull(), "only official").when(apart, "differs"))
    found = rows.withColumn("difference", difference).where("difference is not null").drop("ours", "theirs").persist()  # read twice below
    absent = found.where("subject = 'member'").select(*MEMBER).alias("a")
    theirs = found.where("subject <> 'member'").alias("f").join(absent, [F.col(f"f.{c}").eqNullSafe(F.col(f"a.{c}")) for c in MEMBER], "left_anti")
    return found.where("subject = 'member'").unionByName(theirs)


def provider_panels(annual: DataFrame, lines: DataFrame, rollup: DataFrame) -> DataFrame:
    """Each provider's panel: its members' average payment score and their open suspects.

    A member belongs to the provider with most of its claims among ``lines`` (claim_id, service_date,
    rendering_npi); ties go to the one seen last, then to the smallest identifier. Members without one
    share a row of their payer.
    """
    visits = lines.where("rendering_npi is not null").groupBy(*MEMBER, "rendering_npi", "claim_id").agg(F.max("service_date").alias("seen"))
    seen = visits.groupBy(*MEMBER, "rendering_npi").agg(F.count("*").alias("claims"), F.max("seen").alias("seen"))
    rank = F.struct(-F.col("claims"), -F.unix_date("seen"), F.col("rendering_npi"))
    provider = seen.groupBy(*MEMBER).agg(F.min_by("rendering_npi", rank).alias("rendering_npi"))
    suspects = rollup.groupBy(*MEMBER).agg(F.count("*").alias("suspects"))
    members = annual.select(*MEMBER, "payment_year", "payment_risk_score").join(provider, MEMBER, "left").join(suspects, MEMBER, "left")
    return members.groupBy("payer", "data_source", "payment_year", "rendering_npi").agg(
        F.count("*").alias("panel_members"), F.avg(F.col("payment_risk_score").cast("double")).alias("avg_payment_risk_score"),
        F.coalesce(F.sum("suspects"), F.lit(0)).alias("open_suspects"), F.count("suspects").alias("members_with_suspects"))
