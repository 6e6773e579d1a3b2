"""Feature matrix of spend rows for the detectors, and its standardisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import FEATURES
from ledgerlens.operators.ordering import exact_quantile_value, sequence_within
from ledgerlens.schema import SPEND
from ledgerlens.session import checkpoint, scalar_row


def impute_features(panel: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Seven DOUBLE features per spend row with gaps filled.

    The new-supplier flag becomes 1/0; a missing recency takes the exact
    median recency of all spend rows; a missing z-score becomes 0.
    """
    spend = panel.where(F.col("record_type") == SPEND)
    med = exact_quantile_value(spend, "days_since_last_txn", 0.5)
    fill = {
        "is_new_supplier": F.col("is_new_supplier").cast("double"),
        "days_since_last_txn": F.coalesce(
            F.col("days_since_last_txn"), F.lit(med).cast("double")
        ),
        "amount_zscore_category": F.coalesce(F.col("amount_zscore_category"), F.lit(0.0)),
    }
    return spend.select(
        "record_id",
        *[fill.get(c, F.col(c)).cast("double").alias(c) for c in features],
    )


def feature_moments(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row: mean and population sd (0 replaced by 1) of each feature."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    row = train.agg(*aggs)
    return row.select(
        *[F.col(f"_mu_{c}") for c in features],
        *[
            F.when(F.coalesce(F.col(f"_sd_{c}"), F.lit(0.0)) == 0, F.lit(1.0))
            .otherwise(F.col(f"_sd_{c}"))
            .alias(f"_sd_{c}")
            for c in features
        ],
    )


def standardise_features(
    features_df: DataFrame, train: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """``(x - mean) / sd`` per feature with moments fitted on ``train`` rows."""
    moments = scalar_row(feature_moments(train, features))
    joined = features_df.crossJoin(moments)
    return joined.select(
        *[c for c in features_df.columns if c not in features],
        *[((F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}")).alias(c) for c in features],
    )


def baseline_rows(features_df: DataFrame, panel: DataFrame) -> DataFrame:
    """Feature rows of the baseline (pre-covid) period."""
    pre = panel.where((F.col("record_type") == SPEND) & (F.col("period") == "pre_covid")).select("record_id")
    return features_df.join(pre, "record_id", "left_semi")


def feature_drift(
    features_df: DataFrame, panel: DataFrame, features: Sequence[str], baseline: str = "pre_covid"
) -> DataFrame:
    """How far each feature's values of a month lie from those of the ``baseline`` period.

    One row per ``year_month`` and ``feature``: the month's rows ``n``, ``mean``,
    ``baseline_mean`` and ``distance``, the largest difference between the shares
    of the month's and of the baseline's rows that are at most some value (0: alike,
    1: apart). Without baseline rows the last two are null.

    Rows are first counted by value, so a value that most rows share costs no more
    than any other; running counts then come from range-sorted values.
    """
    about = panel.where(F.col("record_type") == SPEND).select(
        "record_id", "year_month", F.coalesce(F.col("period") == baseline, F.lit(False)).alias("early")
    )
    rows = features_df.select("record_id", *features).join(about, "record_id")
    counts = (
        rows.unpivot(["year_month", "early"], list(features), "feature", "value")
        .groupBy("feature", "value", "year_month")
        .agg(F.count("*").alias("n"), F.count_if("early").alias("early"), F.sum("value").alias("total"), F.sum(F.when(F.col("early"), F.col("value"))).alias("early_total"))
    )
    counts = checkpoint(counts)
    months = counts.groupBy("feature", "year_month").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"))
    base = counts.groupBy("feature").agg(
        F.sum("early").alias("n_early"), F.try_divide(F.sum("early_total"), F.sum("early")).alias("baseline_mean")
    )
    known = counts.where("value is not null")
    by_value = known.groupBy("feature", "value").agg(F.sum("early").alias("early"))
    by_value = sequence_within(by_value, ["feature"], ["value"], count_before={"early_before": F.col("early")})
    steps = sequence_within(
        known.select("feature", "value", "year_month", "n"), ["feature", "year_month"], ["value"], count_before={"before": F.col("n")}
    ).select("feature", "value", "year_month", "n", "before")
    # Between two values of the month only the baseline's share grows, so the largest
    # difference lies at one of the month's values or just before it.
    sizes = months.select("feature", "year_month", F.col("n").alias("size")).join(F.broadcast(base), "feature")
    apart = lambda mine, early: F.abs(mine / F.col("size") - F.try_divide(early, F.col("n_early")))
    distances = (
        steps.join(by_value.select("feature", "value", "early", "early_before"), ["feature", "value"])
        .join(F.broadcast(sizes), ["feature", "year_month"])
        .select(
            "feature",
            "year_month",
            F.greatest(
                apart(F.col("before"), F.col("early_before")),
                apart(F.col("before") + F.col("n"), F.col("early_before") + F.col("early")),
            ).alias("distance"),
        )
        .groupBy("feature", "year_month")
        .agg(F.max("distance").alias("distance"))
    )
    return (
        months.join(F.broadcast(base), "feature")
        .join(distances, ["feature", "year_month"], "left")
        .select("year_month", "feature", "n", "mean", "baseline_mean", "distance")
    )
