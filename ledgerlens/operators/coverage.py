"""What each publisher's monthly files held, and what cleaning lost of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, StudyConfig
from ledgerlens.functions.text import parse_amount, parse_spend_date, strip_ws
from ledgerlens.operators.loaders import is_header_row

OUTCOMES = ("header", "no_supplier", "bad_date", "bad_amount", "loaded")


def row_outcomes(raw: DataFrame, header_rows: bool, two_digit_years: bool) -> DataFrame:
    """The first reason for which loading drops each raw spend row, else ``loaded``."""
    typed = raw.withColumn("_date_text", strip_ws(F.col("date"))).select(
        F.col("_dataset_source").alias("source"),
        "_source_file",
        strip_ws(F.col("supplier")).alias("supplier"),
        parse_spend_date(F.col("_date_text"), two_digit_years).alias("date"),
        parse_amount(F.col("amount")).alias("amount"),
    )
    header = F.coalesce(is_header_row(F.col("supplier")), F.lit(False)) if header_rows else F.lit(False)
    outcome = (
        F.when(header, "header")
        .when(F.coalesce("supplier", F.lit("")) == "", "no_supplier")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("amount").isNull(), "bad_amount")
        .otherwise("loaded")
    )
    return typed.select("source", "_source_file", "date", "amount", outcome.alias("outcome"))


def monthly_coverage_audit(spend_raw: DataFrame, short_raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Files, rows, losses by reason and loaded spend per publisher and file month.

    The month is the one in the file's name. Every publisher has a row for every
    month of the study, so that missing months stand out.
    """
    rows = row_outcomes(spend_raw, True, False).union(row_outcomes(short_raw, False, True))
    parts = [F.regexp_extract("_source_file", r"(\d{4})_(\d{2})\.csv$", k) for k in (1, 2)]
    month = F.when(parts[0] != "", F.concat_ws("-", *parts))
    loaded = F.col("outcome") == "loaded"
    late = loaded & (F.date_format("date", "yyyy-MM") < F.col("file_month"))
    counts = [F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in OUTCOMES]
    per_file = rows.withColumn("file_month", month).groupBy("source", "file_month", "_source_file").agg(
        F.count("*").alias("n_raw"), *counts, F.count_if(late).alias("n_late"),
        F.sum(F.when(loaded, F.col("amount"))).alias("loaded_spend"),
    )
    sums = ["n_raw", *[f"n_{o}" for o in OUTCOMES], "n_late"]
    per_month = per_file.groupBy("source", "file_month").agg(
        F.count("_source_file").alias("n_files"), *[F.sum(c).alias(c) for c in sums], F.sum("loaded_spend").alias("loaded_spend")
    )
    first, last = (d.replace(day=1) for d in (cfg.pre_start, cfg.post_end))
    months = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    grid = per_file.select("source").distinct().select(
        "source", F.explode(F.transform(months, lambda m: F.date_format(m, "yyyy-MM"))).alias("file_month")
    )
    whole = grid.join(per_month, ["source", "file_month"], "left").fillna(0, ["n_files", *sums]).fillna(0.0, ["loaded_spend"])
    return whole.select("source", "file_month", "n_files", *sums, "loaded_spend", (F.col("n_loaded") == 0).alias("is_missing"))
