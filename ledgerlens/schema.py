"""Explicit schemas of the stage tables."""

from __future__ import annotations

from pyspark.sql import types as T

COMMON_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
    ]
)
COMMON_COLUMNS = tuple(f.name for f in COMMON_SCHEMA.fields)

PANEL_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType(), False)]
    + list(COMMON_SCHEMA.fields)
    + [
        T.StructField("supplier_norm", T.StringType()),
        T.StructField("entity_norm", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("is_new_supplier", T.BooleanType()),
        T.StructField("log_amount", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("days_since_last_txn", T.DoubleType()),
        T.StructField("supplier_txn_seq", T.LongType()),
        T.StructField("amount_zscore_category", T.DoubleType()),
    ]
)
PANEL_COLUMNS = tuple(f.name for f in PANEL_SCHEMA.fields)

RULE_FLAG_COLUMNS = (
    "flag_direct_award_covid",
    "flag_price_spike",
    "flag_new_supplier_large_covid",
    "flag_round_amount",
)

SPEND = "trust_spend"
NOTICE = "contract_notice"
