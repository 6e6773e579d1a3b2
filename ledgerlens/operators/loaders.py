"""Typed common rows from the raw spend and notice tables.

Each publisher is a profile of one ``select``; rows are filtered, never
de-duplicated, because repeated payments are real repeated rows in the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import (
    parse_amount,
    parse_spend_date,
    parse_utc_instant,
    strip_ws,
)
from ledgerlens.schema import COMMON_COLUMNS, NOTICE, SPEND
from ledgerlens.session import parsed_once

# Health-sector terms searched in notice text (case-insensitive substrings).
HEALTH_TERMS = (
    "nhs",
    "health",
    "hospital",
    "clinical",
    "ambulance",
    "blood",
    "commissioning support",
    "clinical commissioning",
    "integrated care board",
    "hospice",
    "primary care",
    "care trust",
)

# Searchable text columns per tender-portal relation file.
NOTICE_TEXT_COLUMNS = {
    "main.csv": ("buyer_name", "tender_title", "tender_description"),
    "awards.csv": ("description",),
    "awards_suppliers.csv": ("name",),
}

SHORT_LAYOUT_ENTITY = "WESTSHIRE COUNCIL"


def _blank_to_null(c: Column) -> Column:
    s = strip_ws(c)
    return F.when(s != "", s)


def keyword_filter(
    df: DataFrame,
    terms: Sequence[str] = HEALTH_TERMS,
    text_columns: dict | None = None,
    file_column: str = "_source_file",
) -> DataFrame:
    """Keep rows whose searchable text contains any term, case-insensitively.

    The searchable columns depend on the relation named at the end of
    ``file_column``; the non-null ones present in ``df`` are joined with
    spaces. A relation with none of its columns in ``df`` keeps no rows.
    """
    text_columns = text_columns or NOTICE_TEXT_COLUMNS
    pattern = "(?i)(" + "|".join(t.replace(" ", r"\ ") for t in terms) + ")"
    relation = F.regexp_extract(F.col(file_column), r"([^/]+)$", 1)
    keep = F.lit(False)
    for name, cols in text_columns.items():
        present = [c for c in cols if c in df.columns]
        if not present:
            continue
        text = F.concat_ws(" ", *[F.col(c) for c in present])
        keep = keep | ((relation == name) & text.rlike(pattern))
    return df.where(keep)


def is_header_row(supplier: Column) -> Column:
    """Whether a row repeats the file's header, told by its stripped supplier cell."""
    return F.lower(supplier).rlike(r"^(supplier$|expense)")


def drop_incomplete_rows(df: DataFrame, header_rows: bool) -> DataFrame:
    """Drop rows lacking date, amount or supplier, and optionally repeated
    header rows (supplier ``supplier`` or starting ``expense``, any case)."""
    out = df.where(
        F.col("date").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("supplier").isNotNull()
        & (F.col("supplier") != "")
    )
    if header_rows:
        out = out.where(~is_header_row(F.col("supplier")))
    return out


def load_spend(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Full-layout raw spend rows to common rows; columns named in ``keep`` come first.

    Dates are ISO or day-first per row; amounts lose ``£`` and ``,``; the
    supplier is stripped and upper-cased; a blank buyer takes the upper-cased
    publisher name; incomplete and repeated header rows are dropped.
    """
    raw = raw.withColumns({"_date_text": strip_ws(F.col("date")), "_amount_text": F.col("amount")})
    supplier = _blank_to_null(F.col("supplier"))
    typed = raw.select(
        *keep,
        F.col("_dataset_source").alias("source"),
        F.coalesce(_blank_to_null(F.col("entity")), F.upper(F.col("_dataset_source"))).alias(
            "entity"
        ),
        supplier.alias("supplier"),
        parse_spend_date(F.col("_date_text")).alias("date"),
        parse_amount(F.col("_amount_text")).alias("amount"),
        F.col("expense_type").alias("category"),
        F.col("expense_area").alias("sub_category"),
        F.lit(SPEND).alias("record_type"),
        F.col("transaction_number").alias("transaction_id"),
    )
    kept = drop_incomplete_rows(parsed_once(typed), header_rows=True)
    return kept.withColumn("supplier", F.upper("supplier")).select(*keep, *COMMON_COLUMNS)


def load_short_spend(raw: DataFrame, entity: str = SHORT_LAYOUT_ENTITY, keep: Sequence[str] = ()) -> DataFrame:
    """Short-layout raw spend rows to common rows with a constant buyer; columns named in ``keep`` come first.

    Two-digit years are accepted in day-first dates; there is no transaction id.
    """
    raw = raw.withColumn("_date_text", strip_ws(F.col("date")))
    typed = raw.select(
        *keep,
        F.col("_dataset_source").alias("source"),
        F.lit(entity).alias("entity"),
        _blank_to_null(F.col("supplier")).alias("supplier"),
        parse_spend_date(F.col("_date_text"), two_digit_years=True).alias("date"),
        parse_amount(F.col("amount")).alias("amount"),
        F.col("expense_type").alias("category"),
        F.col("expense_area").alias("sub_category"),
        F.lit(SPEND).alias("record_type"),
        F.lit(None).cast("string").alias("transaction_id"),
    )
    kept = drop_incomplete_rows(parsed_once(typed), header_rows=False)
    return kept.withColumn("supplier", F.upper("supplier")).select(*keep, *COMMON_COLUMNS)


def load_notices(raw: DataFrame, source: str = "NOTICES") -> DataFrame:
    """Health-related notices of the main relation to common rows.

    Times are converted to UTC and kept; the category is the procurement
    method as written; notices have no supplier.
    """
    main = keyword_filter(raw).where(F.col("_source_file").endswith("/main.csv"))
    main = main.withColumn("_date_text", strip_ws(F.col("date")))
    typed = main.select(
        F.lit(source).alias("source"),
        strip_ws(F.col("buyer_name")).alias("entity"),
        F.lit(None).cast("string").alias("supplier"),
        parse_utc_instant(F.col("_date_text")).alias("date"),
        F.col("tender_value_amount").cast("double").alias("amount"),
        F.col("tender_procurementMethod").alias("category"),
        F.col("tender_mainProcurementCategory").alias("sub_category"),
        F.lit(NOTICE).alias("record_type"),
        F.col("tender_id").alias("transaction_id"),
    )
    return parsed_once(typed).where(
        F.col("date").isNotNull()
        & F.col("entity").isNotNull()
        & F.col("amount").isNotNull()
        & (F.col("amount") > 0)
    )


def union_sources(*frames: DataFrame) -> DataFrame:
    """Union common-row frames by name; duplicates stay."""
    out = frames[0].select(*COMMON_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*COMMON_COLUMNS))
    return out
