"""Streaming jobs run to completion over the raw spend tables of a folder.

Each run streams the raw files into a fresh output folder (its own
checkpoint included) and returns the resulting table, so a run is the
same as a stream that has caught up with every uploaded file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.load_jobs import LOAD_SPEND_SQL
from ledgerlens.plans.panel_sql import with_panel
from ledgerlens.session import new_output_path
from ledgerlens.sources.tables import stream_path, table_path
from ledgerlens.streaming import spend_stream


def run_stream_spend_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_output_path(spark, "stream_spend_ingest")
    return spend_stream.stream_spend_ingest(
        spark, stream_path(tables_dir, "spend_raw"), f"{root}/table", f"{root}/checkpoint",
        schema=spend_stream.raw_schema(spark, table_path(tables_dir, "spend_raw")),
    )


def run_stream_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_output_path(spark, "stream_monthly_spend")
    return spend_stream.stream_monthly_spend(
        spark, stream_path(tables_dir, "spend_raw"), stream_path(tables_dir, "spend_short_raw"),
        f"{root}/state", f"{root}/checkpoint",
    )


def frozen_scorer(spark: SparkSession, tables_dir: str):
    """The forest, cuts and category statistics of the batch study, frozen."""
    from pyspark.sql import functions as F

    from ledgerlens.operators.detectors import percentile_cut
    from ledgerlens.operators.ordering import exact_quantile_value
    from ledgerlens.operators.panel import group_zscore_stats
    from ledgerlens.plans.forest_jobs import fit_forest, forest_scores, training_cut
    from ledgerlens.plans.study import Study
    from ledgerlens.streaming.score_stream import FrozenScorer

    s = Study.of(spark, tables_dir)
    model = fit_forest(s)
    p = s.cfg.flag_percentile
    spend = s.spend()
    return FrozenScorer(
        model=model,
        train_cut=training_cut(s, model),
        flag_cut=float(percentile_cut(forest_scores(s), p, "anomaly_score")),
        category_stats=group_zscore_stats(spend, "log_amount", ["source", "category"], ddof=0).where(
            F.col("_sd").isNotNull()),
        median_recency=float(exact_quantile_value(spend, "days_since_last_txn", 0.5) or 0.0),
    )


def run_stream_score_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlens.streaming import score_stream

    root = new_output_path(spark, "stream_score_payments")
    return score_stream.stream_score_payments(
        spark, frozen_scorer(spark, tables_dir),
        stream_path(tables_dir, "spend_raw"), stream_path(tables_dir, "spend_short_raw"),
        f"{root}/state", f"{root}/checkpoint",
    )


# The streams' results once every file is read: the spend loader's rows, and
# the per (source, month) grouping of the panel's spend rows.
STREAM_SPEND_INGEST_SQL = LOAD_SPEND_SQL
STREAM_MONTHLY_SPEND_SQL = with_panel(
    """
SELECT source, year_month, count(*) AS n_transactions, sum(amount) AS total_spend,
  count_if(is_new_supplier) AS n_new_supplier_txns
FROM spend GROUP BY source, year_month"""
)
