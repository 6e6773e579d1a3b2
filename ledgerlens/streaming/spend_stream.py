"""Structured Streaming jobs over monthly spend files as they are uploaded.

* :func:`stream_spend_ingest` turns full-layout raw spend files into common
  rows and appends them to a Parquet table. The file sink commits each
  micro-batch exactly once, and the checkpoint keeps which files were read,
  so a restart neither loses nor repeats rows.
* :func:`stream_monthly_spend` keeps per (source, month) payment counts,
  spend and first-payment counts up to date. Late rows update their own
  month. Each micro-batch

  1. writes its own contribution (counts and sums per source and month)
     under its batch id, so a replayed batch overwrites itself;
  2. merges the first payment of every buyer-supplier pair into a state
     table by taking the earlier of the stored and the new first payment,
     which a replay leaves unchanged;
  3. recomputes only the (source, month) keys the batch touched, including
     the months whose first payments moved, and upserts them into a new
     version of the monthly table.

  Batch ids count up from 0 without gaps, so version ``b - 1`` is the state
  a batch ``b`` starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import DEFAULT, StudyConfig
from ledgerlens.operators import loaders
from ledgerlens.operators.panel import (
    PAIR,
    PAIR_ORDER,
    assign_period,
    filter_plausible_amounts,
    filter_study_window,
    normalise_names,
)
from ledgerlens.schema import COMMON_SCHEMA, SPEND
from ledgerlens.session import store_new

# Size of the files that a micro-batch takes in, unless their number is given. Each batch
# writes the whole state again, so their number has to follow the amount of data, not of files.
BATCH_BYTES = 1 << 30
MONTHLY_SCHEMA = "source string, year_month string, n_transactions long, total_spend double, n_new_supplier_txns long"


def raw_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of a raw table, read from its Parquet footers (a file stream
    needs it up front)."""
    return spark.read.parquet(path).schema


def read_files(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Stream of the Parquet files under ``path``, ``max_files`` of them or ``BATCH_BYTES`` at a time."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def stream_spend_ingest(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Stream every raw file under ``source_path`` into common rows at
    ``table_path`` until no file is left, then return the table."""
    schema = schema or raw_schema(spark, source_path)
    raw = read_files(spark, source_path, schema, max_files_per_trigger)
    query = (
        loaders.load_spend(raw)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(COMMON_SCHEMA).parquet(table_path)


def clean_spend(common: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Spend rows cleaned as for the panel, with their month and pair-order key."""
    df = common.where(F.col("record_type") == SPEND)
    df = filter_study_window(df, cfg.pre_start, cfg.post_end)
    df = filter_plausible_amounts(df, cfg.spend_cap, cfg.notice_cap)
    df = assign_period(normalise_names(df), cfg)
    # Pair order with NULLs last: each nullable field is preceded by its null flag.
    parts = []
    for c in PAIR_ORDER:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    return df.select(
        "source", "amount", *PAIR,
        F.date_format("date", "yyyy-MM").alias("year_month"),
        F.struct(*parts, F.date_format("date", "yyyy-MM").alias("year_month")).alias("order_key"),
    )


class MonthlySpendState:
    """Folder layout and per-batch update of the monthly spend table."""

    def __init__(self, root: str, cfg: StudyConfig = DEFAULT):
        self.root = root.rstrip("/")
        self.cfg = cfg

    def contrib(self, batch_id: int) -> str:
        return f"{self.root}/contrib/batch={batch_id}"

    def firsts(self, batch_id: int) -> str:
        return f"{self.root}/firsts/v={batch_id}"

    def monthly(self, batch_id: int) -> str:
        return f"{self.root}/monthly/v={batch_id}"

    def update(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = store_new(clean_spend(batch, self.cfg), "arrived-payments")  # parsed once, not for every step
        keys = ["source", "year_month"]
        rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_transactions"), F.sum("amount").alias("total_spend")
        ).write.mode("overwrite").parquet(self.contrib(batch_id))

        new = rows.groupBy(*PAIR).agg(F.min("order_key").alias("first"))
        if batch_id > 0:
            old = spark.read.parquet(self.firsts(batch_id - 1))
            merged = old.unionByName(new).groupBy(*PAIR).agg(F.min("first").alias("first"))
        else:
            old = None
            merged = new
        merged.write.mode("overwrite").parquet(self.firsts(batch_id))
        merged = spark.read.parquet(self.firsts(batch_id))

        def first_key(df: DataFrame) -> DataFrame:
            return df.select(F.col("first.source").alias("source"), F.col("first.year_month").alias("year_month"))

        touched = rows.select(*keys).union(first_key(merged.join(new.select(*PAIR), list(PAIR), "left_semi")))
        if old is not None:
            touched = touched.union(first_key(old.join(new.select(*PAIR), list(PAIR), "left_semi")))
        touched = touched.distinct()

        totals = (
            spark.read.parquet(f"{self.root}/contrib")
            .where(F.col("batch") <= batch_id)
            .join(touched, keys, "left_semi")
            .groupBy(*keys)
            .agg(F.sum("n_transactions").alias("n_transactions"), F.sum("total_spend").alias("total_spend"))
        )
        burn_in = F.lit(self.cfg.burn_in_end).cast("timestamp_ntz")
        new_counts = (
            first_key(merged.where(F.col("first.date") > burn_in))
            .join(touched, keys, "left_semi")
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_new_supplier_txns"))
        )
        recomputed = totals.join(new_counts, keys, "left").select(
            *keys, "n_transactions", "total_spend",
            F.coalesce("n_new_supplier_txns", F.lit(0)).cast("long").alias("n_new_supplier_txns"),
        )
        if batch_id > 0:
            previous = spark.read.schema(MONTHLY_SCHEMA).parquet(self.monthly(batch_id - 1))
            out = previous.join(touched, keys, "left_anti").unionByName(recomputed)
        else:
            out = recomputed
        out.write.mode("overwrite").parquet(self.monthly(batch_id))

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest complete version of the monthly table."""
        versions = spark.read.parquet(f"{self.root}/monthly")
        latest = versions.agg(F.max("v").alias("v"))
        return versions.join(latest, "v").select(*[f.split()[0] for f in MONTHLY_SCHEMA.split(", ")])


def stream_monthly_spend(
    spark: SparkSession,
    full_layout_path: str,
    short_layout_path: str,
    state_root: str,
    checkpoint_path: str,
    cfg: StudyConfig = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream both spend layouts into the monthly table under ``state_root``
    until no file is left, then return its newest version."""
    full, short = (
        read_files(spark, path, raw_schema(spark, path), max_files_per_trigger) for path in (full_layout_path, short_layout_path)
    )
    common = loaders.load_spend(full).unionByName(loaders.load_short_spend(short))
    state = MonthlySpendState(state_root, cfg)
    query = (
        common.writeStream.foreachBatch(state.update)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.current(spark)
