"""Hard negatives against a comparison of all rows in plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxlake.llm import hard_negatives


def expected(rows, width, share=80):
    usable = {}
    for key, vector, label in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[2] is None, r[2] or 0)):
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(key, (label, [math.floor(256 * x) for x in vector] + [0] * (width - len(vector))))
    out = []
    for a, (label, vector) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), k, n) for k, (n, v) in usable.items() if k != a)
        for top, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and share * -top <= -100 * s[0] <= -100 * top][:5]
            out += [(a, positive, i + 1, k, -top, -s) for i, (s, k, _) in enumerate(near)]
    return sorted(out)


def mined(table):
    found = hard_negatives.hard_negatives(table, "vec_id", "embedding", "label", F.col("vec_id") % 10 == 0)
    return sorted(map(tuple, found.collect()))


def test_equal_to_a_full_comparison(spark):
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(11)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in centres[i % 4]], rng.randint(0, 2)) for i in range(150)]
    rows += [(200 + i, rows[0][1], i % 3) for i in range(12)]  # ties
    rows += [(300, None, 1), (310, [1.0, None], 1), (320, [float("nan")] * 11, 1), (330, rows[1][1], None), (None, rows[1][1], 1),
             (340, [], 1), (350, [0.0] * 11, 2), (360, [3.0, -900.0], 0), (0, rows[0][1], rows[0][2]), (370, rows[2][1], 99)]
    table = spark.createDataFrame(
        [(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, label int, anchor int, key int").repartition(5)
    assert mined(table) == expected(rows, 11) != []
    assert mined(table.limit(0)) == []


def test_table_look_ups_give_inner_products():
    rng = np.random.default_rng(3)
    anchors, rows = rng.integers(-300, 300, (9, 21)), rng.integers(-5000, 5000, (40, 21))
    found = hard_negatives.scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows))
    assert (found == rows @ anchors.T).all()


def test_components_that_might_overflow_are_refused(spark):
    table = spark.createDataFrame([(0, [1e30], 1), (1, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(Exception, match="too large"):
        mined(table)
