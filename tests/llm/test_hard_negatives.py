"""Hard negatives against a plain search, on vectors made up for the tests."""

import math
import random

from pyspark.sql import functions as F

from ovenbird.llm.hard_negatives import mine

SCHEMA = "vec_id long, embedding array<float>, label int, score string"  # score: a name that the operator uses itself


def vectors():
    """Few different directions, so that scores tie, with rows that can't take part and a repeated row."""
    draw = random.Random(5)
    rows = [(i, [draw.choice([0.25, 0.5, 1.0]) for _ in range(4)], draw.choice([1, 1, 2, 3]), "x") for i in range(150)]
    rows += [(200, None, 1, "x"), (201, [1.0, None], 1, "x"), (202, [math.nan] * 4, 1, "x"), (203, [math.inf] * 4, 2, "x"), (204, [1.0] * 4, None, "x")]
    return rows + [(None, [1.0] * 4, 1, "x"), (206, [1.0], 2, "x"), (207, [], 3, "x"), rows[20]]


def plain_search(rows):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for anchor in {r[0]: r for r in rows if r[0] % 10 == 0}.values():
        scored = sorted((-sum(x * y for x, y in zip(anchor[2], v)), i, label) for i, label, v in rows)
        positives = [(i, -s) for s, i, label in scored if label == anchor[1] and i != anchor[0]][:5]
        for positive, high in positives:
            fitting = [(i, -s) for s, i, label in scored if label != anchor[1] and 50 * high <= -100 * s <= 95 * high][:3]
            result += [(anchor[0], positive, rank, i, high, s) for rank, (i, s) in enumerate(fitting, 1)]
    return sorted(result)


def test_hard_negatives_in_any_blocks(spark):
    want = plain_search(vectors())
    assert len(want) > 100
    for block in (1 << 14, 9):
        got = mine(spark, spark.createDataFrame(vectors(), SCHEMA), F.col("vec_id") % 10 == 0, block=block).collect()
        assert sorted(map(tuple, got)) == want


def test_no_vectors(spark):
    assert mine(spark, spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
