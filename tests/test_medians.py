"""Grouped sums, means and lower medians against brute force."""

from __future__ import annotations

import math
import random

import pytest

from lakemarts.operators import grouped_profile
from lakemarts.plans.reports import LINEITEMS


def test_hot_small_and_empty_groups_have_exact_lower_medians(spark):
    rng = random.Random(11)
    hot = [float(rng.randrange(0, 10**9)) for _ in range(200_000)]
    # Made-up groups: key 1 holds nearly all rows, key 3 only NULLs, and one key is NULL.
    rows = [(1, v) for v in hot] + [(2, v) for v in (3.0, 1.0, 2.0, 4.0)] + [(3, None), (3, None), (None, 5.0)]
    df = spark.createDataFrame(rows, "k bigint, x double").repartition(8)
    got = {r.k: (r.n, r.m) for r in grouped_profile(df, ["k"], [("n", "count", "x"), ("m", "median", "x")]).collect()}
    middle = sorted(hot)[math.ceil(len(hot) / 2) - 1]
    assert got == {1: (200_000, middle), 2: (4, 2.0), 3: (0, None), None: (1, 5.0)}


def test_sums_and_means_do_not_round_their_inputs(spark):
    row = ("2024-01-01", "2024-01-03", "A")
    lines = spark.createDataFrame(
        [(1, 0.004, 0.1, 0.0825, *row), (1, 0.004, 0.2, 0.0825, *row), (1, 0.004, 0.3, 0.0825, *row)],
        "l_orderkey bigint, l_extendedprice double, l_discount double, l_tax double, l_shipdate string, l_receiptdate string, l_returnflag string",
    )
    got = LINEITEMS.build(lines).first()
    assert got.sum_extendprice == pytest.approx(0.012)
    assert got.mean_tax == pytest.approx(0.0825)
    assert got.mean_discount == 0.2
