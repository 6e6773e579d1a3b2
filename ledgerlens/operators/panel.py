"""The transaction panel: cleaning filters, keys, periods and relationship features.

``build_panel`` runs, in order: study-window filter, plausible-amount filter,
name keys, period labels, relationship sequence (new supplier, recency,
position), calendar features, category z-score and record ids. Filters run
first, so a dropped refund never counts as a first payment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, StudyConfig
from ledgerlens.functions.text import normalise_entity, normalise_supplier
from ledgerlens.operators.ordering import sequence_within
from ledgerlens.schema import NOTICE, PANEL_COLUMNS, SPEND
from ledgerlens.session import join_group_values, store_new

PAIR = ("entity_norm", "supplier_norm")
# Order of rows inside a pair: date, then the publisher id, amount and the
# remaining columns, so same-day rows have one defined order.
PAIR_ORDER = (
    "date",
    "transaction_id",
    "amount",
    "source",
    "entity",
    "supplier",
    "category",
    "sub_category",
    "record_type",
)


def calendar_date(c="date") -> Column:
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def filter_study_window(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Keep rows whose calendar date lies in ``[start, end]``; NULL dates go."""
    d = calendar_date()
    return df.where(d.between(F.lit(start), F.lit(end)))


def filter_plausible_amounts(df: DataFrame, spend_cap: float, notice_cap: float) -> DataFrame:
    """Keep ``0 < amount <= cap`` of the row's record type; others go."""
    a = F.col("amount")
    rt = F.col("record_type")
    return df.where(
        (a > 0)
        & (((rt == SPEND) & (a <= spend_cap)) | ((rt == NOTICE) & (a <= notice_cap)))
    )


def normalise_names(df: DataFrame) -> DataFrame:
    """Add ``supplier_norm`` and ``entity_norm`` matching keys."""
    return df.withColumns(
        {
            "supplier_norm": normalise_supplier("supplier"),
            "entity_norm": normalise_entity("entity"),
        }
    )


def period_label(c: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Closed-range period of a calendar date; NULL outside the study window."""
    return (
        F.when(c.between(F.lit(cfg.pre_start), F.lit(cfg.covid_start - dt.timedelta(days=1))), "pre_covid")
        .when(c.between(F.lit(cfg.covid_start), F.lit(cfg.covid_end)), "covid")
        .when(c.between(F.lit(cfg.covid_end + dt.timedelta(days=1)), F.lit(cfg.post_end)), "post_covid")
    )


def assign_period(df: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Add ``period`` by calendar date and drop rows outside every period."""
    return df.withColumn("period", period_label(calendar_date(), cfg)).where(
        F.col("period").isNotNull()
    )


def open_period_label(c: Column, start: dt.date, end: dt.date) -> Column:
    """Open-ended period: before ``start`` pre, after ``end`` post, else covid."""
    return (
        F.when(c < F.lit(start), "pre_covid")
        .when(c > F.lit(end), "post_covid")
        .otherwise("covid")
    )


def assign_period_open(
    df: DataFrame, start: dt.date = DEFAULT.covid_start, end: dt.date = DEFAULT.covid_end
) -> DataFrame:
    """Record id and open-ended period label of every row; drops nothing."""
    return df.select("record_id", open_period_label(calendar_date(), start, end).alias("period_open"))


def calendar_features(df: DataFrame) -> DataFrame:
    """Add ``log_amount``, ``year``, ``month``, ``year_month`` and ``day_of_week`` (Monday 0)."""
    return df.withColumns(
        {
            "log_amount": F.log1p("amount"),
            "year": F.year("date"),
            "month": F.month("date"),
            "year_month": F.date_format("date", "yyyy-MM"),
            "day_of_week": F.weekday("date"),
        }
    )


def relationship_history(df: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Relationship features per (buyer, supplier) pair, and record ids.

    * ``is_new_supplier``: the pair's first spend row, if dated after the burn-in;
    * ``supplier_txn_seq``: 1-based position in the pair;
    * ``days_since_last_txn``: whole days since the pair's previous row;
    * ``record_id``: 0-based position ordered by buyer, supplier (NULLs last)
      and pair order.

    A NULL supplier forms its own pair per buyer. Skew-safe: see
    :func:`ledgerlens.operators.ordering.sequence_within`.
    """
    seq = sequence_within(
        df,
        by=PAIR,
        order=PAIR_ORDER,
        lag=["date"],
        count_before={"_spend_before": F.col("record_type") == SPEND},
    )
    return seq.withColumns(
        {
            "record_id": F.col("_row_index").cast("long"),
            "supplier_txn_seq": (F.col("_pos") + 1).cast("long"),
            "days_since_last_txn": F.timestamp_diff("DAY", F.col("_prev_date"), F.col("date")).cast(
                "double"
            ),
            "is_new_supplier": (F.col("record_type") == SPEND)
            & (F.col("_spend_before") == 0)
            & (F.col("date") > F.lit(cfg.burn_in_end).cast("timestamp_ntz")),
        }
    ).drop("_row_index", "_pos", "_n", "_prev_date", "_spend_before")


def group_zscore_stats(df: DataFrame, value: str, by, ddof: int) -> DataFrame:
    """Mean and standard deviation of ``value`` per group (NULL keys are groups)."""
    sd = F.stddev_pop(value) if ddof == 0 else F.stddev_samp(value)
    return df.groupBy(*by).agg(F.avg(value).alias("_mean"), sd.alias("_sd"))


def group_zscore(
    df: DataFrame, value: str, by, out: str, ddof: int = 0, eps: float = 1e-9
) -> DataFrame:
    """Add ``out = (value - mean) / (sd + eps)`` over groups ``by``.

    The per-group statistics are aggregated (partial aggregation absorbs hot
    groups) and joined back as a counted lookup, not computed by a window.
    """
    by = list(by)
    sd = F.stddev_pop(value) if ddof == 0 else F.stddev_samp(value)
    groups = df.groupBy(*by).agg(F.avg(value).alias("_mean"), sd.alias("_sd"), F.count("*").alias("_n_group"))
    joined = join_group_values(df, groups, by, "_n_group")
    z = (F.col(value) - F.col("_mean")) / (F.col("_sd") + F.lit(eps)) if eps else F.try_divide(
        F.col(value) - F.col("_mean"), F.col("_sd")
    )
    return joined.withColumn(out, z).drop("_mean", "_sd", "_n_group")


def build_panel(common: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Clean common rows into the 22-column transaction panel."""
    df = filter_study_window(common, cfg.pre_start, cfg.post_end)
    df = filter_plausible_amounts(df, cfg.spend_cap, cfg.notice_cap)
    df = normalise_names(df)
    df = store_new(assign_period(df, cfg), "cleaned-rows")  # sorting reads its input twice
    df = relationship_history(df, cfg)
    df = calendar_features(df)
    df = group_zscore(df, "log_amount", ["source", "category"], "amount_zscore_category")
    return df.select(*PANEL_COLUMNS)


def retention_summary(common: DataFrame, panel: DataFrame) -> DataFrame:
    """Rows before and after cleaning, overall, per source and per period."""
    before = common.groupBy("source").agg(F.count(F.lit(1)).alias("n_before"))
    after_src = panel.groupBy("source").agg(F.count(F.lit(1)).alias("n_after"))
    by_source = before.join(after_src, "source", "full").select(
        F.lit("source").alias("grouping"),
        F.col("source").alias("group_value"),
        F.coalesce("n_before", F.lit(0)).alias("n_before"),
        F.coalesce("n_after", F.lit(0)).alias("n_after"),
    )
    total = by_source.agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
    ).select(
        F.lit("total").alias("grouping"),
        F.lit(None).cast("string").alias("group_value"),
        F.col("n_before").cast("long"),
        F.col("n_after").cast("long"),
    )
    by_period = panel.groupBy("period").agg(F.count(F.lit(1)).alias("n_after")).select(
        F.lit("period").alias("grouping"),
        F.col("period").alias("group_value"),
        F.lit(None).cast("long").alias("n_before"),
        F.col("n_after").cast("long"),
    )
    pct = F.try_divide(F.col("n_after") * 100.0, F.col("n_before"))
    from ledgerlens.functions.numeric import round_dp

    rows = total.unionByName(by_source.select("grouping", "group_value", F.col("n_before").cast("long"), F.col("n_after").cast("long"))).unionByName(by_period)
    return rows.withColumn(
        "pct_kept", F.when(F.col("grouping") == "period", F.lit(None).cast("double")).otherwise(round_dp(pct, 2))
    )
