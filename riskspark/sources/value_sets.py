"""Published constants that scoring needs and the input tables do not carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

V24 = "HCC-V24"
V28 = "HCC-V28"

# CMS-HCC adjustment rates as published for payment years 2018-2027:
# (model_version, payment_year, normalization_factor, ma_coding_pattern_adjustment, blend_weight).
ADJUSTMENT_RATES = [
    (V24, 2018, "1.015", "0.059", "1.00"),
    (V24, 2019, "1.038", "0.059", "1.00"),
    (V24, 2020, "1.069", "0.059", "1.00"),
    (V24, 2021, "1.097", "0.059", "1.00"),
    (V24, 2022, "1.118", "0.059", "1.00"),
    (V24, 2023, "1.127", "0.059", "1.00"),
    (V24, 2024, "1.146", "0.059", "0.67"),
    (V24, 2025, "1.153", "0.059", "0.33"),
    (V28, 2024, "1.015", "0.059", "0.33"),
    (V28, 2025, "1.045", "0.059", "0.67"),
    (V28, 2026, "1.067", "0.059", "1.00"),
    (V28, 2027, "1.079", "0.059", "1.00"),
]

RATE_TYPE = T.DecimalType(6, 3)

ADJUSTMENT_RATES_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType(), False),
    T.StructField("payment_year", T.IntegerType(), False),
    T.StructField("normalization_factor", RATE_TYPE, False),
    T.StructField("ma_coding_pattern_adjustment", RATE_TYPE, False),
    T.StructField("blend_weight", RATE_TYPE, False),
])


def adjustment_rates(spark: SparkSession, rows=None) -> DataFrame:
    """The adjustment-rate table as exact decimals (12 rows by default)."""
    from decimal import Decimal

    rows = ADJUSTMENT_RATES if rows is None else rows
    data = [(v, int(y), Decimal(n), Decimal(c), Decimal(w)) for v, y, n, c, w in rows]
    return spark.createDataFrame(data, ADJUSTMENT_RATES_SCHEMA)


# HCCs whose presence lets V28 heart-failure HCC 223 stand.
HEART_FAILURE_HCC = "223"
HEART_FAILURE_SUPPORT = ["221", "222", "224", "225", "226"]

# Age groups at or above 65; disabled interactions apply to none of them.
AGED_AGE_GROUPS = ["65-69", "70-74", "75-79", "80-84", "85-89", "90-94", ">=95"]

# Medicare dual status codes: full-benefit and partial-benefit duals.
FULL_DUAL_CODES = ["02", "04", "08"]
PARTIAL_DUAL_CODES = ["01", "03", "05", "06"]

# Institutional bill-type prefixes: inpatient, and outpatient (which also
# needs an eligible procedure code).
INPATIENT_BILL_PREFIXES = ["11", "41"]
OUTPATIENT_BILL_PREFIXES = ["12", "13", "43", "71", "73", "76", "77", "85"]

# Pattern for a plain decimal number: optional sign, optional integer part
# with a point, then digits.
NUMERIC_PATTERN = r"^[+-]?([0-9]*\.)?[0-9]+$"
