"""Steps whose cost has to follow the data: what is sent, parsed and held at a time."""

import datetime as dt
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.functions import trees
from ledgerlens.operators import loaders, panel
from ledgerlens.operators.ordering import sequence_within
from ledgerlens.session import join_lookup
from ledgerlens.streaming import spend_stream


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_large_lookups_are_not_sent_whole(spark):
    rows = spark.range(10)
    assert "strategy=broadcast" in optimized(join_lookup(rows, spark.range(1_000), "id"))
    assert "strategy=broadcast" not in optimized(join_lookup(rows, spark.range(200_000), "id"))


def test_filters_do_not_parse_again(spark):
    names = ["_dataset_source", "entity", "date", "expense_type", "expense_area", "supplier", "transaction_number", "amount"]
    # Made up for the test.
    raw = spark.createDataFrame([("s", "e", "01/02/2021", "t", "a", " Acme Ltd\t", "1", "£1,000.50")], ", ".join(f"{c} string" for c in names))
    cleaned = panel.filter_study_window(loaders.load_spend(raw), dt.date(2019, 1, 1), dt.date(2024, 12, 31))
    cleaned = panel.assign_period(panel.filter_plausible_amounts(cleaned, 5e7, 2e9))
    filters = [line for line in optimized(cleaned).splitlines() if "Filter" in line]
    assert filters and not [line for line in filters if "gettimestamp" in line or "translate" in line]
    assert [tuple(r) for r in cleaned.select("supplier", "amount", "period").collect()] == [("ACME LTD", 1000.5, "covid")]


def test_sequences_read_their_sorted_rows_once(spark):
    n = 30_000  # several batches in a task
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 > 0, F.lit("most")).when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("g"),
        F.when(F.col("id") % 2 == 0, F.lit(float("nan"))).otherwise(1.0).alias("h"),
        F.when(F.col("id") % 11 > 0, F.col("id")).alias("v"), "id",
    )
    found = sequence_within(rows, ["g", "h"], ["id"], lag=["v"], count_before={"before": F.col("v")})
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("PushedFilters: []" in line for line in scans) <= 1 and "SortMergeJoin" not in plan
    groups, wanted = {}, {}
    for r in rows.collect():  # in the order of id
        groups.setdefault((r.g, str(r.h)), []).append(r)
    index = 0
    for key in sorted(groups, key=lambda k: (k[0] is None, k[0] or "", k[1] == "nan")):
        total, previous = 0, None
        for pos, r in enumerate(groups[key]):
            wanted[r.id] = (index, pos, previous, total)
            index, total, previous = index + 1, total + (r.v or 0), r.v
    assert {r.id: (r._row_index, r._pos, r._prev_v, r.before) for r in found.collect()} == wanted


def test_path_lengths_follow_each_tree_in_little_memory():
    rng = np.random.default_rng(5)
    n_trees, depth = 100, 6
    x = rng.integers(0, 20, (10_000, 4)).astype(float)
    x[3, 1] = np.nan
    grown = [trees.grow_tree(rng.integers(0, 20, (64, 4)).astype(float), rng, depth) for _ in range(n_trees)]
    width = max(len(t[0]) for t in grown)
    feature, threshold, left, right, _, value = (
        np.array([np.pad(t[i], (0, width - len(t[i])), constant_values=-1) for t in grown]) for i in range(6)
    )
    tracemalloc.start()
    got = trees.path_lengths(x, feature, threshold, left, right, value, depth)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * 8 * len(x) * n_trees

    def walk(row, t):
        node = 0
        while feature[t, node] >= 0:
            node = (left if row[feature[t, node]] <= threshold[t, node] else right)[t, node]
        return value[t, node]

    for i in range(20):
        assert np.isclose(got[i], np.mean([walk(x[i], t) for t in range(n_trees)]), rtol=1e-12)


def test_small_files_share_a_micro_batch(spark, tmp_path):
    for layout in ("full", "short"):
        columns = ["_dataset_source", "entity", "expense_type", "expense_area", "supplier", "transaction_number"]
        # Made up for the test.
        rows = spark.range(6).select(*[F.lit("x").alias(c) for c in columns], F.lit("2021-03-01").alias("date"), F.lit("5").alias("amount"))
        rows.repartition(3).write.parquet(str(tmp_path / layout))
    found = spend_stream.stream_monthly_spend(spark, *[str(tmp_path / f) for f in ("full", "short", "state", "progress")])
    assert [tuple(r) for r in found.collect()] == [("x", "2021-03", 12, 60.0, 2)]
    assert len(list((tmp_path / "state" / "monthly").glob("v=*"))) == 1
