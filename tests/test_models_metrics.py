"""Metrics against brute force, and models on planted signals.

The rows here are generated by the tests (random, seeded) and are made up.
"""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.operators import datasets


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_random_split_is_repeatable_and_sized(spark):
    rows = [(f"T{i % 97}", i) for i in range(20000)]
    df = spark.createDataFrame(rows, "ticker string, date long")
    with pytest.warns(UserWarning):
        a = datasets.random_split(df)
    with pytest.warns(UserWarning):
        b = datasets.random_split(df.repartition(7).orderBy(F.rand(5)))
    assert a.exceptAll(b).count() == 0
    share = a.filter("split = 'test'").count() / 20000
    assert abs(share - 0.2) < 0.01


def test_range_split_ranks_match_plain_ranks(spark):
    from marketlake.operators import ranking

    rng = random.Random(5)
    rows = [(d, float(rng.randint(0, 300))) for d in range(3) for _ in range(400)] + [(3, 1.0)]
    df = spark.createDataFrame(rows, "d int, v double")
    split = ranking.average_ranks(df, ["d"], "v", n_ranges=7)
    plain = ranking.average_ranks(df, ["d"], "v")
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0
    for d in range(4):
        vals = [v for dd, v in rows if dd == d]
        want = sorted((v, sum(1 for w in vals if w < v) + (sum(1 for w in vals if w == v) + 1) / 2) for v in set(vals))
        got = sorted({(r.v, r["rank"]) for r in split.filter(F.col("d") == d).collect()})
        assert got == want


def test_independent_fits_keep_their_order(spark):
    from marketlake.plans.modeling import side_by_side

    counts = side_by_side((lambda n=n: spark.range(n).count()) for n in (30, 1, 20, 3, 7, 5))
    assert counts == [30, 1, 20, 3, 7, 5]
