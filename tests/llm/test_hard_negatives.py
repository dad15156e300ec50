"""Hard negatives against a search through all pairs; all vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.llm.hard_negatives import hard_negatives

ROWS = "vec_id long, label int, embedding array<float>, id string, cell string, anchor string"


def plain(rows, anchors, positives=5, negatives=5):
    """All results by sorting every row for every anchor."""
    usable = sorted({(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)})
    found = set()
    for a, label, asked in usable:
        if anchors(a):
            scored = sorted((-sum(x * y for x, y in zip(asked, v)), i, other == label) for i, other, v in usable if i != a)
            for p, positive, _ in [x for x in scored if x[2]][:positives]:
                below = [(s, i) for s, i, same in scored if not same and 80 * -p <= 100 * -s <= 100 * -p][:negatives]
                found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(below, 1)}
    return found


def check(spark, rows, anchors=lambda i: i % 10 == 0, **settings):
    df = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], ROWS)
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0, **settings).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, anchors)


@pytest.mark.parametrize("spread", [2, 40])
def test_equals_a_search_of_all_pairs(spark, spread):
    """Clustered and scattered whole-number vectors, with many ties; small trees and passes, so that there are several."""
    draw = np.random.default_rng(spread)
    middles = draw.integers(-40, 40, (12, 6))
    vectors = middles[draw.integers(0, 12, 900)] + draw.integers(-spread, spread + 1, (900, 6))
    rows = [(i, int(draw.integers(0, 4)), v.astype(float).tolist()) for i, v in enumerate(vectors)]
    check(spark, rows, size=300, anchors_at_once=40)


def test_many_equal_vectors(spark):
    check(spark, [(i, i % 3, [3.0, 4.0] if i % 5 else [float(i % 7), 1.0]) for i in range(700)], size=100)


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 2.0]), (0, 1, [1.0, 2.0]), (1, 1, [2.0, 2.0, 5.0]), (2, 2, [1.0]), (3, 2, []), (4, 2, [2.0, 1.9]), (5, None, [2.0, 2.0]), (6, 2, None),
            (None, 2, [2.0, 2.0]), (7, 2, [float("nan"), 2.0]), (8, 2, [None, 2.0]), (9, 2, [float("inf"), 2.0]), (10, 2, [0.0, 0.0]), (20, 3, [-1.0, -1.0]), (21, 3, [1.0, 1.0])]
    rows = [(i, label, v and [float(np.float32(x)) if x is not None else None for x in v]) for i, label, v in rows]
    check(spark, rows)
    check(spark, [])
    check(spark, [(1, 1, [1.0])])
