import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldqc.llm import hard_negatives
from fieldqc.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, window int"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


def plain_mining(rows, every, positives, negatives):
    """All products of every anchor, sorted."""
    rows = [(i, [int((256 * x) // 1) for x in v], label) for i, v, label in rows]
    out = []
    for anchor, vector, label in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in rows)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            fits = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:negatives]
            out += [(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("copies", [0, 300])
def test_equals_comparing_every_row(spark, monkeypatch, copies):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 13)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [rng.gauss(x, 0.4) for x in centres[i % 12]], i % 3) for i in range(900)]
    # Floats as the table stores them.
    rows = [(i, np.array(v, "float32").astype(float).tolist(), label) for i, v, label in rows]
    rows += [(900 + i, rows[5][1], i % 3) for i in range(copies)]
    got = mine_hard_negatives(table(spark, rows).repartition(3), F.expr("vec_id % 25 = 0"))
    assert sorted(map(tuple, got.collect())) == plain_mining(rows, 25, 5, 3)


def test_odd_rows_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75, 0.0], 2), (3, [0.75], 3)]
    odd = [(None, [1.0, 0.0], 1), (5, None, 2), (6, [0.75, None], 2), (7, [float("nan"), 0.0], 2), (8, [float("inf"), 0.0], 2), (9, [0.75, 0.0], None)]
    got = mine_hard_negatives(table(spark, good + odd), F.expr("vec_id = 0")).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 3, 65536, 49152)]
    assert mine_hard_negatives(table(spark, []), F.expr("vec_id = 0")).count() == 0
    assert mine_hard_negatives(table(spark, good), F.expr("vec_id = 77")).count() == 0
