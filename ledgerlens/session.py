"""Session helpers: reliable checkpoints, output folders and size-checked joins."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows up to which a lookup table is broadcast after its size has been counted. Spark's
# driver holds such a table several times over: collected, hashed and serialised.
BROADCAST_MAX_ROWS = 100_000
# A key is common if one in this many rows has it; there can't be more common keys than that.
COMMON_KEY_SHARE = 1_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, configuring the context if needed.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    with no setting gets a fresh temporary folder: on a cluster a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder for tables written by jobs: ``ledgerlens.output.dir`` or a
    per-session subfolder of the checkpoint folder."""
    configured = spark.conf.get("ledgerlens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_root(spark).rstrip("/")
    session_dir = spark.conf.get("ledgerlens.session.output", None)
    if not session_dir:
        session_dir = f"{root}/ledgerlens-output-{uuid.uuid4().hex[:12]}"
        spark.conf.set("ledgerlens.session.output", session_dir)
    return session_dir


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the output root."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back.

    What was shuffled for it is freed once it is written, not whenever the driver
    next collects its garbage.
    """
    spark, free = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(free, "false")
    spark.conf.set(free, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(free, before)
    return spark.read.schema(df.schema).parquet(path)


def store_new(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` in a fresh output folder and read it back.

    Unlike a checkpoint, the result has the size of what was written, not an estimate
    from the plan behind it. Joins multiply such estimates, so loops have to store their state.
    """
    return store(df, new_output_path(df.sparkSession, name))


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a derived lookup table, broadcasting it only after counting it.

    ``small`` is usually an aggregate; counting it costs one short job and
    proves the broadcast bound. Beyond ``max_rows`` the join is left to the
    planner (sort-merge, or adaptive re-planning at run time).
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def join_group_values(rows: DataFrame, groups: DataFrame, on: Sequence[str], n: str, needed: Column | None = None) -> DataFrame:
    """Give every row the values of its group; null keys count as equal.

    ``groups`` has one row per key, with the number of rows in column ``n``. It is
    broadcast if it is small. Otherwise only its common keys are, and the rows that have
    them are dealt out over all tasks, so none gets a whole large group. The same holds for
    rows that aren't ``needed``, whose values may stay null.
    """
    values = [c for c in groups.columns if c not in on]
    groups = store_new(groups, "group-values")
    n_groups, n_rows = groups.agg(F.count("*"), F.sum(n)).first()
    keyed = groups.select(*[F.col(c).alias(f"_key_{c}") for c in on], F.struct(*values).alias("_values"))
    keys = [f"_key_{c}" for c in on]
    same = F.lit(True)
    for c in on:
        same = same & F.col(c).eqNullSafe(F.col(f"_key_{c}"))
    give = lambda found: [F.col(f"`{c}`") for c in rows.columns] + [found[c].alias(c) for c in values]
    if n_groups <= BROADCAST_MAX_ROWS:
        return rows.join(F.broadcast(keyed), same, "left").select(*give(F.col("_values")))
    common = keyed.where(F.col("_values")[n] * COMMON_KEY_SHARE >= n_rows).withColumnRenamed("_values", "_common")
    asks = F.col("_common").isNull() & (F.lit(True) if needed is None else F.coalesce(needed, F.lit(False)))
    dealt = rows.join(F.broadcast(common), same, "left").drop(*keys)
    dealt = dealt.withColumn("_deal", F.when(asks, F.lit(0)).otherwise(F.monotonically_increasing_id() + 1))
    joined = dealt.join(keyed.withColumn("_asked", F.lit(0)), same & (F.col("_deal") == F.col("_asked")), "left")
    return joined.select(*give(F.coalesce("_common", "_values")))


def parsed_once(df: DataFrame) -> DataFrame:
    """Let later filters test the columns of ``df`` instead of parsing them again.

    Filters are otherwise moved below the expressions they test and repeat them, once
    for every condition. One that depends on the partition stays above them, and so do
    those that follow it.
    """
    return df.withColumn("_part", F.spark_partition_id()).where("_part >= 0").drop("_part")


def scalar_row(df: DataFrame) -> DataFrame:
    """Mark a one-row frame (a global aggregate) for broadcast; it is bounded by construction."""
    return F.broadcast(df)


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy step at least one partition per core.

    Small stored stages are read back packed into few partitions; a model
    evaluated in Python tasks over them would leave cores idle. Inputs that
    already have the default parallelism, as every large input has, are
    returned unchanged (no shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
