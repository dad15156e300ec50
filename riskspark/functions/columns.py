"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.value_sets import FULL_DUAL_CODES, NUMERIC_PATTERN, PARTIAL_DUAL_CODES

SCORE = T.DecimalType(28, 6)
# Narrow working type for score arithmetic: keeps division exact instead of
# letting Spark cut the scale when precision would pass 38.
WORK = T.DecimalType(18, 6)

MEMBER = ["person_id", "payer", "data_source"]
CUTOFF = ["collection_start_date", "collection_end_date"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_text(c) -> Column:
    """True when the text is a plain decimal number such as ``57``, ``.5`` or ``+61``."""
    return col(c).rlike(NUMERIC_PATTERN)


def date_text(c) -> Column:
    """A date printed as ``yyyy-MM-dd``."""
    return F.date_format(col(c), "yyyy-MM-dd")


def coefficient(c="coefficient") -> Column:
    """A coefficient as an exact decimal."""
    return col(c).cast(SCORE)


def round3(c) -> Column:
    """Round half-up to three places and return the score type."""
    return F.round(col(c), 3).cast(SCORE)


def dual_status(code) -> Column:
    code = col(code)
    return (F.when(code.isin(*FULL_DUAL_CODES), "Full")
            .when(code.isin(*PARTIAL_DUAL_CODES), "Partial")
            .otherwise("Non"))


def risk_model_code(medicaid, dual, orec, institutional) -> Column:
    """Community or institutional model code from a segment's attributes.

    ``INS`` for institutional, else ``C`` + N/F/P (non-Medicaid, full dual,
    partial dual) + A/D (aged, disabled). Null when no rule fits.
    """
    medicaid, dual, orec, institutional = map(col, (medicaid, dual, orec, institutional))
    middle = (F.when(medicaid == "No", "N").when(dual == "Full", "F")
              .when(dual == "Partial", "P"))
    last = F.when(orec == "Aged", "A").when(orec == "Disabled", "D")
    return F.when(institutional == "Yes", F.lit("INS")).otherwise(
        F.concat(F.lit("C"), middle, last))


def _bands(*limits: tuple[int, str]) -> Column:
    """The name of each age from 0 to 95, given the first age of every band."""
    return F.array(*[F.lit([name for start, name in limits if start <= age][-1]) for age in range(96)])


def age_band(age, status, orec_code) -> Column:
    """The model's age group for an age on 1 February of the payment year.

    New enrollees get single years 65-69; a new enrollee aged 64 whose OREC
    is ``0`` or null already counts as 65. Negative ages give null. Bands are looked up in a list, as a chain
    of comparisons makes code that Java runs without compiling it.
    """
    age, status, orec_code = map(col, (age, status, orec_code))
    old = [(70, "70-74"), (75, "75-79"), (80, "80-84"), (85, "85-89"), (90, "90-94"), (95, ">=95")]
    five_year = _bands((0, "0-34"), (35, "35-44"), (45, "45-54"), (55, "55-59"), (60, "60-64"), (65, "65-69"), *old)
    new = _bands((0, "0-34"), (35, "35-44"), (45, "45-54"), (55, "55-59"), (60, "60-64"), (64, "65"),
                 *[(year, str(year)) for year in range(66, 70)], *old)
    not_aged = (age == 64) & (orec_code != "0")
    return F.get(F.when((status == "New") & F.coalesce(~not_aged, F.lit(True)), new).otherwise(five_year), F.when(age > 95, 95).otherwise(age))


def floor_years(days) -> Column:
    """Whole years in a number of days, at 365.25 days a year."""
    return F.floor(col(days) / F.lit(365.25)).cast("int")


def nulls_last_key(*cols) -> list[Column]:
    """Sort-key parts that order each column ascending with nulls last."""
    out = []
    for c in cols:
        c = col(c)
        out.extend([c.isNull(), c])
    return out
