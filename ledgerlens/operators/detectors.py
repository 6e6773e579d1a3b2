"""Score cuts and simple detectors shared by the learned ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import exact_quantile_value
from ledgerlens.schema import SPEND

SENTINEL = -1e6


def new_supplier_amount_baseline(panel: DataFrame) -> DataFrame:
    """A first payment to a new supplier scores its category z-score (NULL as 0);
    every other spend row scores the sentinel -1e6."""
    spend = panel.where(F.col("record_type") == SPEND)
    score = F.when(
        F.col("is_new_supplier"), F.coalesce(F.col("amount_zscore_category"), F.lit(0.0))
    ).otherwise(F.lit(SENTINEL))
    return spend.select("record_id", score.alias("anomaly_score"))


def percentile_cut(scores: DataFrame, p: float, score: str = "anomaly_score"):
    """Exact percentile ``p`` (0-100) of a score column, as a float."""
    return exact_quantile_value(scores, score, p / 100.0)


def flag_top_percentile(
    scores: DataFrame, p: float = 98.0, score: str = "anomaly_score", out: str = "is_anomaly"
) -> DataFrame:
    """Flag ``score >= P_p(score)`` over all scored rows.

    If the cut falls on the sentinel score, only scores above it are flagged,
    so a detector that abstains on most rows cannot flag them all.
    """
    cut = percentile_cut(scores, p, score)
    if cut is None:
        return scores.withColumn(out, F.lit(False))
    c = F.lit(float(cut))
    flag = F.when(c == F.lit(SENTINEL), F.col(score) > c).otherwise(F.col(score) >= c)
    return scores.withColumn(out, F.coalesce(flag, F.lit(False)))
