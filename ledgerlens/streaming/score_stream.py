"""Score spend payments as their files arrive, with a frozen forest and cut.

The model, the training cut, the flag threshold and the per (source,
category) log-amount statistics are fitted once on the stored study and
frozen; each micro-batch of cleaned payments then gets its seven features
and is scored and flagged in Spark tasks.

Relationship features need the history of each buyer-supplier pair. It is
kept as a versioned state table (one row per pair: payments so far and the
last payment date), read at version ``b - 1`` by batch ``b`` and written at
version ``b``, so a replayed batch recomputes the same rows. History is in
arrival order: a payment is scored against the pair's payments that arrived
before it, and within a batch in payment order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, StudyConfig
from ledgerlens.operators import forest, loaders
from ledgerlens.operators.ordering import sequence_within
from ledgerlens.operators.panel import (
    PAIR,
    PAIR_ORDER,
    assign_period,
    filter_plausible_amounts,
    filter_study_window,
    normalise_names,
)
from ledgerlens.schema import SPEND
from ledgerlens.session import join_lookup, store_new

SCORED_COLUMNS = (
    "source", "entity", "supplier", "supplier_norm", "date", "amount", "category", "period",
    "log_amount", "amount_zscore_category", "days_since_last_txn", "supplier_txn_seq",
    "is_new_supplier", "month", "day_of_week", "anomaly_score", "is_anomaly",
)


@dataclass
class FrozenScorer:
    """Everything a payment is scored with, fixed before the stream starts."""

    model: forest.IsolationForestModel
    train_cut: float
    flag_cut: float
    category_stats: DataFrame
    median_recency: float


class PaymentScorer:
    """Per-batch feature building, scoring and pair-history update."""

    def __init__(self, frozen: FrozenScorer, root: str, cfg: StudyConfig = DEFAULT):
        self.frozen = frozen
        self.root = root.rstrip("/")
        self.cfg = cfg

    def history(self, batch_id: int) -> str:
        return f"{self.root}/history/v={batch_id}"

    def scored(self, batch_id: int) -> str:
        return f"{self.root}/scored/batch={batch_id}"

    def update(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cfg = self.cfg
        df = batch.where(F.col("record_type") == SPEND)
        df = filter_study_window(df, cfg.pre_start, cfg.post_end)
        df = filter_plausible_amounts(df, cfg.spend_cap, cfg.notice_cap)
        df = store_new(assign_period(normalise_names(df), cfg), "arrived-payments")
        seq = sequence_within(df, by=PAIR, order=PAIR_ORDER, lag=["date"])
        if batch_id > 0:
            prior = spark.read.parquet(self.history(batch_id - 1))
        else:
            prior = spark.createDataFrame([], "entity_norm string, supplier_norm string, n_prior long, last_date timestamp_ntz")
        hist = prior.withColumnsRenamed({k: f"_h_{k}" for k in PAIR})
        cond = F.lit(True)
        for k in PAIR:
            cond = cond & seq[k].eqNullSafe(hist[f"_h_{k}"])
        joined = seq.join(hist, cond, "left")
        n_prior = F.coalesce(F.col("n_prior"), F.lit(0))
        prev = F.coalesce(F.col("_prev_date"), F.col("last_date"))
        burn_in = F.lit(cfg.burn_in_end).cast("timestamp_ntz")
        feats = joined.withColumns({
            "log_amount": F.log1p("amount"),
            "month": F.month("date").cast("double"),
            "day_of_week": F.weekday("date").cast("double"),
            "supplier_txn_seq": (n_prior + F.col("_pos") + 1).cast("double"),
            "days_since_last_txn": F.coalesce(
                F.timestamp_diff("DAY", prev, F.col("date")).cast("double"), F.lit(self.frozen.median_recency)
            ),
            "is_new_supplier": ((n_prior + F.col("_pos") == 0) & (F.col("date") > burn_in)).cast("double"),
        })
        # One row per (source, category); broadcast only after counting it.
        stats = self.frozen.category_stats.withColumnsRenamed({"source": "_s", "category": "_c"})
        feats = join_lookup(
            feats, stats, feats["source"].eqNullSafe(F.col("_s")) & feats["category"].eqNullSafe(F.col("_c")), "left"
        ).withColumn(
            "amount_zscore_category",
            F.coalesce((F.col("log_amount") - F.col("_mean")) / (F.col("_sd") + F.lit(1e-9)), F.lit(0.0)),
        )
        feature_columns = [c for c in SCORED_COLUMNS if c not in ("anomaly_score", "is_anomaly")]
        scored = forest.score_rows(store_new(feats.select(*feature_columns), "payment-features"), self.frozen.model)
        out = scored.withColumn("anomaly_score", F.col("_raw_score") - F.lit(self.frozen.train_cut)).withColumn(
            "is_anomaly", F.col("anomaly_score") >= F.lit(self.frozen.flag_cut)
        ).select(*SCORED_COLUMNS)
        out.write.mode("overwrite").parquet(self.scored(batch_id))

        batch_hist = df.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_prior"), F.max("date").alias("last_date"))
        merged = prior.unionByName(batch_hist).groupBy(*PAIR).agg(
            F.sum("n_prior").alias("n_prior"), F.max("last_date").alias("last_date")
        )
        merged.write.mode("overwrite").parquet(self.history(batch_id))

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/scored").drop("batch")


def stream_score_payments(
    spark: SparkSession,
    frozen: FrozenScorer,
    full_layout_path: str,
    short_layout_path: str,
    root: str,
    checkpoint_path: str,
    cfg: StudyConfig = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream both spend layouts through the frozen scorer until no file is
    left; return every scored payment."""
    from ledgerlens.streaming.spend_stream import raw_schema, read_files

    full, short = (
        read_files(spark, path, raw_schema(spark, path), max_files_per_trigger) for path in (full_layout_path, short_layout_path)
    )
    common = loaders.load_spend(full).unionByName(loaders.load_short_spend(short))
    scorer = PaymentScorer(frozen, root, cfg)
    query = (
        common.writeStream.foreachBatch(scorer.update)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return scorer.result(spark)
