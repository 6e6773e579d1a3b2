"""Exact quantiles with ties and the rank test for groups of unlike size."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.functions.probability import log_hypergeom_sf
from ledgerlens.operators import ordering, stats


def test_quantiles_with_mostly_equal_values_match_numpy(spark):
    values = [5.0] * 900 + [float(k) for k in range(100)]
    rows = [(("x", None)[k % 2], v) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, v double")
    wanted = {"low": 0.03, "mid": 0.5, "high": 0.983}
    got = {r.g: r for r in ordering.exact_quantiles(df, "v", ["g"], wanted).collect()}
    for g in ("x", None):
        mine = [v for k, v in rows if k == g]
        assert got[g].n == len(mine)
        for name, q in wanted.items():
            assert got[g][name] == pytest.approx(np.quantile(mine, q))
    assert ordering.exact_quantile_value(df, "v", 0.95) == pytest.approx(np.quantile(values, 0.95))
    assert ordering.exact_quantile_value(df.where("v > 1000"), "v", 0.5) is None


def test_rank_test_is_exact_if_one_group_is_small():
    small, large = 3, 12
    ranks = range(1, small + large + 1)
    u = [sum(c) - small * (small + 1) / 2 for c in itertools.combinations(ranks, small)]
    for first in (6.0, 9.0, 25.0):
        far = max(first - 6, small * large - (first - 6))
        want = min(1.0, 2 * sum(x >= far for x in u) / len(u))
        assert stats.mann_whitney_row(small, large, first, 0.0)["p_value"] == pytest.approx(want)


def test_mean_intervals_follow_the_bootstrap_distribution(spark):
    rng = np.random.default_rng(9)
    groups = {"few": rng.normal(5, 2, 7), "many": rng.exponential(3, 4000), "same": np.full(1500, 0.1), "none": np.array([])}
    rows = [(p, float(x)) for p, xs in groups.items() for x in xs] + [("none", None), ("few", None), (None, 2.0)]
    df = spark.createDataFrame([(k, p, x, x and x + 100) for k, (p, x) in enumerate(rows)], "record_id long, period string, a double, b double")
    run = lambda frame: {(r.column_name, r.period): r for r in stats.bootstrap_mean_ci(frame, ["a", "b"], "period").collect()}
    got = run(df.repartition(5))
    assert len(got) == 10
    for p, xs in groups.items():
        r, moved = got["a", p], got["b", p]
        assert r.n == len(xs)
        if not len(xs):
            assert (r.point, r.ci_low, r.ci_high) == (None, None, None)
            continue
        means = np.concatenate([xs[rng.integers(0, len(xs), (2000, len(xs)))].mean(axis=1) for _ in range(20)])
        low, high = np.percentile(means, [2.5, 97.5])
        assert r.point == pytest.approx(xs.mean())
        assert abs(r.ci_low - low) <= 0.1 * (high - low) + 1e-12 and abs(r.ci_high - high) <= 0.1 * (high - low) + 1e-12
        assert [x - 100 for x in (moved.point, moved.ci_low, moved.ci_high)] == pytest.approx([r.point, r.ci_low, r.ci_high])
    same = got["a", "same"]
    assert (same.point, same.ci_low, same.ci_high) == (0.1, 0.1, 0.1)
    assert got["a", None].ci_low == got["a", None].ci_high == 2.0
    again = run(df.repartition(2))
    assert all(again[key].ci_low == pytest.approx(r.ci_low, rel=1e-12) for key, r in got.items() if r.n)


def test_rank_test_is_exact_for_a_few_rows_against_very_many():
    least = stats.mann_whitney_row(8, 10_000_000, 36.0, 0.0)["p_value"]  # the few rows hold the eight first ranks
    assert least == pytest.approx(2 / math.comb(10_000_008, 8))
    middle = 8 * (10_000_008 + 1) / 2
    assert stats.mann_whitney_row(8, 10_000_000, middle, 0.0)["p_value"] == pytest.approx(1.0)


def test_overlap_tail_matches_exact_fractions_and_takes_large_counts():
    for k, N, K, n in [(0, 20, 7, 9), (3, 20, 7, 9), (7, 20, 7, 9), (5, 12, 9, 8), (1, 50, 1, 1), (0, 5, 0, 3)]:
        ways = sum(math.comb(K, x) * math.comb(N - K, n - x) for x in range(k, min(n, K) + 1) if n - x <= N - K)
        assert log_hypergeom_sf(k, N, K, n) == pytest.approx(math.log(ways / math.comb(N, n)), abs=1e-9)
    assert log_hypergeom_sf(8, 20, 7, 9) == -math.inf
    # With half the rows flagged either way, the mean is about the median.
    assert log_hypergeom_sf(250_000_000, 10**9, 5 * 10**8, 5 * 10**8) == pytest.approx(math.log(0.5), abs=1e-3)


@pytest.mark.parametrize("most_sent", [0, 1_000_000])
def test_ranks_of_mostly_equal_values_are_right_and_spread(spark, monkeypatch, most_sent):
    monkeypatch.setattr(session, "BROADCAST_MAX_ROWS", most_sent)
    values = [7.0] * 9000 + [float(k) for k in range(900)] + [None] * 100
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double").repartition(8)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ranked = stats.average_ranks(df, "v").withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    want = pd.Series(values).rank()
    assert np.allclose(ranked.set_index("id")["_rank"].sort_index(), want, equal_nan=True)
    assert ranked["task"].value_counts().max() < 0.3 * len(values)
