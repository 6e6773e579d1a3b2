"""Streams over uploaded monthly files: files arrive out of order in two
waves, the second run resumes from the saved progress, and the result
equals the batch job over all files."""

import os
import tempfile

from pyspark.sql import functions as F

from frames import assert_same_rows
from ledgerlens.operators import loaders
from ledgerlens.operators.panel import build_panel
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import spend_stream


def _split_by_file(df, folder, files, start=0):
    """Write the rows of each listed source file as its own Parquet folder."""
    for i, name in enumerate(files, start):
        df.where(F.col("_source_file") == name).coalesce(1).write.parquet(f"{folder}/part_{i:04d}")


def _waves(df):
    names = sorted(r[0] for r in df.select("_source_file").distinct().collect())
    # later months first, then the earlier ones: every row of the second wave is late
    return names[len(names) // 2:], names[: len(names) // 2]


def test_ingest_resumes_without_loss_or_repeat(spark, odd):
    raw = read_table(spark, odd, "spend_raw")
    first, second = _waves(raw)
    root = tempfile.mkdtemp(prefix="ledgerlens-stream-")
    src = os.path.join(root, "incoming")
    _split_by_file(raw, src, first)
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    schema = raw.schema
    spend_stream.stream_spend_ingest(spark, f"{src}/*", table, ckpt, max_files_per_trigger=8, schema=schema)
    _split_by_file(raw, src, second, start=len(first))
    got = spend_stream.stream_spend_ingest(spark, f"{src}/*", table, ckpt, max_files_per_trigger=8, schema=schema)
    got = spend_stream.stream_spend_ingest(spark, f"{src}/*", table, ckpt, max_files_per_trigger=8, schema=schema)
    assert_same_rows(got, loaders.load_spend(raw).toPandas())


def test_monthly_totals_after_late_files_equal_batch(spark, odd):
    full = read_table(spark, odd, "spend_raw")
    short = read_table(spark, odd, "spend_short_raw")
    root = tempfile.mkdtemp(prefix="ledgerlens-monthly-")
    f1, f2 = _waves(full)
    s1, s2 = _waves(short)
    _split_by_file(full, f"{root}/full", f1)
    _split_by_file(short, f"{root}/short", s1)
    args = (f"{root}/full/*", f"{root}/short/*", f"{root}/state", f"{root}/ckpt")
    spend_stream.stream_monthly_spend(spark, *args, max_files_per_trigger=8)
    _split_by_file(full, f"{root}/full", f2, start=len(f1))
    _split_by_file(short, f"{root}/short", s2, start=len(s1))
    got = spend_stream.stream_monthly_spend(spark, *args, max_files_per_trigger=8)

    common = loaders.load_spend(full).unionByName(loaders.load_short_spend(short))
    panel = build_panel(common).where(F.col("record_type") == "trust_spend")
    want = panel.groupBy("source", "year_month").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("amount").alias("total_spend"),
        F.count_if("is_new_supplier").alias("n_new_supplier_txns"),
    )
    assert_same_rows(got, want.toPandas(), abs_tol=1e-4)


def test_scoring_stream_in_one_batch_equals_batch_scores(spark, odd):
    from ledgerlens.plans import forest_jobs, stream_jobs

    streamed = stream_jobs.run_stream_score_payments(spark, odd)
    batch = forest_jobs.run_isolation_forest_scores(spark, odd)
    a = sorted(round(r[0], 9) for r in streamed.select("anomaly_score").collect())
    b = sorted(round(r[0], 9) for r in batch.select("anomaly_score").collect())
    assert a == b
    flags_stream = streamed.where("is_anomaly").count()
    flags_batch = batch.where("is_anomaly").count()
    assert flags_stream == flags_batch
