"""Review tables on small rows with known answers, and their laws on whole tables."""

import datetime as dt

from ledgerlens.operators import stats


def test_order_is_stable_only_if_all_variants_rank_alike(spark):
    flagged = {("a", "1"): (1, 2), ("a", "2"): (0, 3), ("b", "1"): (1, 1), ("b", "2"): (1, 2)}
    rows = [(c, v, p, k < n) for (c, v), ns in flagged.items() for p, n in zip("xy", ns) for k in range(4)]
    df = spark.createDataFrame(rows, "check_name string, variant string, period string, flag boolean")
    got = {(r.check_name, r.variant): r for r in stats.rate_ordering(df, ["x", "y"]).collect()}
    assert {k: r.order_stable for k, r in got.items()} == {("a", "1"): True, ("a", "2"): True, ("b", "1"): False, ("b", "2"): False}
    assert got["a", "2"].rate_y_pct == 75.0
    assert not any(r.order_stable for r in stats.rate_ordering(df, ["x", "y", "z"]).collect())
