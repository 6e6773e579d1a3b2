"""Reading the raw input tables of a study from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "spend_raw",
    "spend_short_raw",
    "notices_raw",
    "archive_files",
    "archive_lines",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    A table stored as few large row groups is read by as few tasks, while
    the parsing that follows (dates, amounts, names) is CPU-heavy. Such an
    input is spread over the session's default parallelism first; a table
    that already has that many splits, as any large table has, is left as
    it is.
    """
    from ledgerlens.session import spread

    return spread(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` for a file stream source.

    A file stream reads a folder or a glob, not a single file. The first
    letter of the name is written as a one-letter character class, which
    makes the path a glob matching exactly this table, stored as one
    Parquet file or as a folder of part files.
    """
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
