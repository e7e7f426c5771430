"""Hard negatives against plain inner products over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import hard_negatives
from ordermart.llm.hard_negatives import Mining, mine

SCHEMA = "vec_id long, label int, vector array<long>, scores string, anchor_id string"  # the last two clash with names used inside


def brute_force(rows, is_anchor, mining=Mining()):
    rows = [r for r in rows if None not in r[:3] and None not in r[2]]
    product = lambda x, y: sum(a * b for a, b in zip(x, y))
    found = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        ranked = sorted((-product(vector, v), i, l) for i, l, v in rows if i != anchor)
        for positive, i, _ in [r for r in ranked if r[2] == label][: mining.positives]:
            near = [r for r in ranked if r[2] != label and mining.least_percent * -positive <= 100 * -r[0] <= 100 * -positive]
            found += [(anchor, i, k, j, -positive, -s) for k, (s, j, _) in enumerate(near[: mining.negatives], 1)]
    return sorted(found)


def mined(spark, rows, mining=Mining(), every=5):
    df = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    return sorted(map(tuple, mine(df, F.col("vec_id") % every == 0, mining).collect()))


@pytest.mark.parametrize("largest", [3, 300, 1_000_000])
def test_equals_brute_force_over_several_blocks(spark, monkeypatch, largest):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 60)
    rng = random.Random(largest)
    rows = [(i, rng.randrange(3), [rng.randint(-largest // 3, largest) for _ in range(11)]) for i in range(150)]
    rows += [(200 + i, i % 3, rows[0][2]) for i in range(12)]  # ties
    rows += [(300, None, [1] * 11), (305, 1, None), (310, 1, [1, None]), (None, 1, [1] * 11), (315, 2, [5, 5]), (320, 0, [])]
    expected = brute_force(rows, lambda i: i % 5 == 0)
    assert expected and mined(spark, rows) == expected


def test_few_partners_and_other_numbers(spark):
    rows = [(0, 1, [9, 1]), (1, 1, [8, 0]), (2, 2, [7, 7]), (3, 2, [7, 3]), (4, 2, [1, 0]), (5, 3, [9, 9])]
    mining = Mining(positives=2, negatives=1, least_percent=50)
    assert mined(spark, rows, mining) == brute_force(rows, lambda i: i % 5 == 0, mining) != []
    assert mined(spark, rows[:1]) == [] and mined(spark, []) == []


def test_lookups_equal_products():
    rng = np.random.default_rng(4)
    anchors, candidates = rng.integers(-500, 500, (7, 24)), rng.integers(-500, 500, (30, 24))
    found = hard_negatives.scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(candidates, 10))
    assert (found == candidates @ anchors.T).all()


def test_too_large_components_are_refused(spark):
    with pytest.raises(OverflowError):
        mined(spark, [(0, 1, [1 << 40]), (1, 1, [1])])


def test_quantised_vectors(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(hard_negatives.quantised("v", 256)).collect()] == [[128, -1], None, None, None, None, []]
