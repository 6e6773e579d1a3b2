"""Audit rules over the panel, their combination, rates, severities and overlaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import PERIOD_LABELS, PERIODS, SEVERITY_LABELS
from ledgerlens.operators.ordering import exact_quantile_value, exact_quantiles
from ledgerlens.schema import NOTICE, RULE_FLAG_COLUMNS, SPEND
from ledgerlens.session import join_group_values

# Procurement methods that award without open competition (lower case).
DIRECT_AWARD_METHODS = ("limited", "direct", "negotiated without prior publication")


def flag_direct_award_covid(panel: DataFrame) -> DataFrame:
    """Covid-period notices awarded without open competition."""
    flag = (
        (F.col("record_type") == NOTICE)
        & (F.col("period") == "covid")
        & F.coalesce(F.lower(F.col("category")).isin(*DIRECT_AWARD_METHODS), F.lit(False))
    )
    return panel.select("record_id", flag.alias("flag_direct_award_covid"))


def _with_pair_median(panel: DataFrame) -> DataFrame:
    """Add ``_median``, the exact median payment of each spend row's buyer and supplier."""
    pair = ["entity_norm", "supplier_norm"]
    spend = F.col("record_type") == SPEND
    medians = exact_quantiles(panel.where(spend), "amount", pair, {"_median": 0.5})
    return join_group_values(panel, medians.withColumnRenamed("n", "_n_pair"), pair, "_n_pair", spend)


def _price_spike(k: float) -> Column:
    above = F.col("amount") > F.lit(k) * F.greatest(F.col("_median"), F.lit(1.0))
    return (F.col("record_type") == SPEND) & F.coalesce(above, F.lit(False))


def flag_price_spike(panel: DataFrame, k: float = 3.0) -> DataFrame:
    """Spend rows above ``k * max(pair median, 1)``; the median covers the pair's
    whole history. Medians are exact, and no pair is gathered in one task."""
    return _with_pair_median(panel).select("record_id", _price_spike(k).alias("flag_price_spike"))


def flag_new_supplier_large_covid(panel: DataFrame, q: float = 0.9) -> DataFrame:
    """New-supplier covid spend rows strictly above the covid spend percentile ``q``."""
    covid_spend = (F.col("record_type") == SPEND) & (F.col("period") == "covid")
    cut = exact_quantile_value(panel.where(covid_spend), "amount", q)
    if cut is None:
        flag = F.lit(False)
    else:
        flag = covid_spend & F.col("is_new_supplier") & (F.col("amount") > F.lit(float(cut)))
    return panel.select("record_id", F.coalesce(flag, F.lit(False)).alias("flag_new_supplier_large_covid"))


def round_amount_flag(unit: float = 10000.0) -> Column:
    a = F.col("amount")
    return (F.col("record_type") == SPEND) & (a >= unit) & (F.try_mod(a, F.lit(float(unit))) == 0)


def flag_round_amount(panel: DataFrame, unit: float = 10000.0) -> DataFrame:
    """Spend rows of at least ``unit`` that are exact multiples of it."""
    return panel.select("record_id", F.coalesce(round_amount_flag(unit), F.lit(False)).alias("flag_round_amount"))


def apply_audit_rules(panel: DataFrame) -> DataFrame:
    """All four rule flags per panel row, their count and whether any fired.

    All flags are expressions on a row once it has the median of its pair; the
    new-supplier rule uses one scalar cut.
    """
    cut_rows = panel.where((F.col("record_type") == SPEND) & (F.col("period") == "covid"))
    cut = exact_quantile_value(cut_rows, "amount", 0.9)
    direct = (
        (F.col("record_type") == NOTICE)
        & (F.col("period") == "covid")
        & F.coalesce(F.lower(F.col("category")).isin(*DIRECT_AWARD_METHODS), F.lit(False))
    )
    covid_spend = (F.col("record_type") == SPEND) & (F.col("period") == "covid")
    large_new = F.lit(False) if cut is None else (
        covid_spend & F.col("is_new_supplier") & (F.col("amount") > F.lit(float(cut)))
    )
    out = _with_pair_median(panel).select(
        "record_id",
        direct.alias("flag_direct_award_covid"),
        _price_spike(3.0).alias("flag_price_spike"),
        F.coalesce(large_new, F.lit(False)).alias("flag_new_supplier_large_covid"),
        F.coalesce(round_amount_flag(), F.lit(False)).alias("flag_round_amount"),
    )
    count = sum(F.col(c).cast("int") for c in RULE_FLAG_COLUMNS)
    return out.select(
        "record_id", *RULE_FLAG_COLUMNS,
        count.cast("int").alias("rule_flag_count"),
        (count > 0).alias("rule_flagged"),
    )


def period_label_column(c: str = "period") -> Column:
    expr = None
    for key, label in PERIOD_LABELS.items():
        expr = (F.when(F.col(c) == key, label) if expr is None else expr.when(F.col(c) == key, label))
    return expr


def severity_column(c: str = "rule_flag_count") -> Column:
    n = F.col(c)
    return (
        F.when(n <= 0, SEVERITY_LABELS[0])
        .when(n == 1, SEVERITY_LABELS[1])
        .when(n == 2, SEVERITY_LABELS[2])
        .otherwise(SEVERITY_LABELS[3])
    )


def severity_by_period(flagged: DataFrame) -> DataFrame:
    """Rows per (period label, severity), all 3 x 4 combinations, zero-filled."""
    counts = flagged.groupBy(
        period_label_column().alias("period_label"), severity_column().alias("severity")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    spark = flagged.sparkSession
    grid = spark.createDataFrame(
        [(PERIOD_LABELS[p], s) for p in PERIODS for s in SEVERITY_LABELS],
        "period_label string, severity string",
    )
    return grid.join(counts, ["period_label", "severity"], "left").select(
        "period_label", "severity", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def flag_overlap(df: DataFrame, a: str, b: str) -> DataFrame:
    """Sizes of flags ``a`` and ``b``, their intersection and differences,
    overlap as % of ``a``, and the Jaccard index (NULL for an empty union)."""
    A = F.coalesce(F.col(a).cast("boolean"), F.lit(False))
    B = F.coalesce(F.col(b).cast("boolean"), F.lit(False))
    counts = df.agg(
        F.count_if(A).alias("n_a"),
        F.count_if(B).alias("n_b"),
        F.count_if(A & B).alias("n_both"),
        F.count_if(A & ~B).alias("n_a_only"),
        F.count_if(~A & B).alias("n_b_only"),
    )
    return counts.select(
        "n_a", "n_b", "n_both", "n_a_only", "n_b_only",
        F.when(F.col("n_a") > 0, F.col("n_both") * 100.0 / F.col("n_a")).alias("pct_of_a"),
        F.when(
            F.col("n_a") + F.col("n_b") - F.col("n_both") > 0,
            F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both")).cast("double"),
        ).alias("jaccard"),
    )
