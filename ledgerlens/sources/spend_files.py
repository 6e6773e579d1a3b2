"""Spend files of either kind, text or workbook: what they hold, and what became of each.

A workbook's first sheet arrives as lines like those of a text file, with cells joined by
commas. So one reading serves both: find the header, place the fields, take the cells.
Files that can't be read that way keep a row that says why.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.loaders import load_short_spend, load_spend
from ledgerlens.sources import archive

FIELDS = tuple(archive.HEADER_ALIASES)


@dataclass
class SpendFiles:
    """The chosen files (``file_id``, ``status``) and the raw rows of those that could be read."""

    files: DataFrame
    rows: DataFrame

    def payments(self) -> DataFrame:
        """Typed common rows with their ``file_id``."""
        short = F.col("_dataset_source").isin(*archive.SHORT_LAYOUT_FOLDERS)
        full_rows, short_rows = self.rows.where(~short), self.rows.where(short)
        return load_spend(full_rows, keep=["file_id"]).unionByName(load_short_spend(short_rows, keep=["file_id"]))


def read_spend_files(files: DataFrame, lines: DataFrame, workbooks: bool) -> SpendFiles:
    """Read the spend workbooks, or the spend text files, that :func:`archive.select_source_files` keeps.

    A file's ``status`` is ``empty`` (no lines), ``no_header`` (only short-layout files
    do without one: their cells have fixed places), ``no_supplier_or_amount`` (the
    header lacks one of them) or ``read``. Lines after the header are rows, all lines
    if there is none. Empty and missing cells are null, surplus cells are ignored.
    """
    is_workbook = ~F.lower("file_name").endswith(".csv")
    chosen = archive.select_source_files(files).where((F.col("kind") == "spend") & (is_workbook == F.lit(workbooks)))
    lines = lines.join(chosen.select("file_id"), "file_id", "left_semi")
    commas = lines.select("file_id", F.lit(",").alias("sep")).distinct()
    separators = commas if workbooks else archive.line_separators(lines)
    headers = archive.detect_header_row(lines, separators=separators).select("file_id", "header_row")
    mapped = archive.map_header_aliases(lines, headers, separators=separators)
    places = mapped.groupBy("file_id").pivot("field", list(FIELDS)).agg(F.first("pos"))

    fixed = {name: at for at, name in enumerate(archive.SHORT_POSITIONAL_FIELDS)}
    short = F.col("folder").isin(*archive.SHORT_LAYOUT_FOLDERS)
    titled = F.col("header_row").isNotNull()
    found = lines.select("file_id").distinct().withColumn("_filled", F.lit(True))
    placed = chosen.join(found, "file_id", "left").join(headers, "file_id", "left").join(places, "file_id", "left")
    status = (
        F.when(F.col("_filled").isNull(), "empty")
        .when(~titled & ~short, "no_header")
        .when(titled & (F.col("supplier").isNull() | F.col("amount").isNull()), "no_supplier_or_amount")
        .otherwise("read")
    )
    placed = placed.select(
        "file_id", "file_path", "folder", status.alias("status"), F.coalesce(F.col("header_row") + 1, F.lit(0)).alias("first_line"),
        *[F.when(titled, F.col(f)).otherwise(F.lit(fixed.get(f))).alias(f"at_{f}") for f in FIELDS],
    )
    body = lines.join(placed.where("status = 'read'"), "file_id").where("line_no >= first_line").join(separators, "file_id")
    body = body.withColumn("cells", archive.split_cells(F.col("text"), F.col("sep")))
    cell = lambda f: F.nullif(F.get("cells", F.col(f"at_{f}")), F.lit(""))
    rows = body.select(
        "file_id", "line_no", F.col("folder").alias("_dataset_source"), F.col("file_path").alias("_source_file"),
        *[cell(f).alias(f) for f in FIELDS],
    )
    return SpendFiles(placed.select("file_id", "status"), rows)


def archive_ingest_report(files: DataFrame, lines: DataFrame, workbook_lines: DataFrame) -> DataFrame:
    """What was read from every file of the archive, or why it was skipped.

    ``status`` is the first that applies: ``unknown_folder``, ``hidden``, ``not_used`` (a
    type or relation that is never read), ``superseded`` (another upload of the same
    month is read), then those of :func:`read_spend_files`. ``n_payments`` and ``spend``
    are null for files that hold no payments by their folder.
    """
    text, books = read_spend_files(files, lines, workbooks=False), read_spend_files(files, workbook_lines, workbooks=True)
    payments = text.payments().unionByName(books.payments())
    paid = payments.groupBy("file_id").agg(F.count("*").alias("n"), F.sum("amount").alias("spend"))
    length = lines.select("file_id").unionByName(workbook_lines.select("file_id")).groupBy("file_id").agg(F.count("*").alias("n_lines"))
    outcome = text.files.unionByName(books.files)
    chosen = archive.select_source_files(files).select("file_id", F.lit(True).alias("chosen"))

    name = F.col("file_name")
    spends = F.col("folder").isin(*archive.FULL_LAYOUT_FOLDERS, *archive.SHORT_LAYOUT_FOLDERS)
    spends = F.coalesce(spends, F.lit(False))
    notices = F.coalesce(F.col("folder") == archive.NOTICE_FOLDER, F.lit(False))
    extension = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    used = F.when(spends, extension.isin(*archive.SPEND_EXTENSIONS)).otherwise(name.isin(*archive.NOTICE_FILES))
    status = (
        F.when(~spends & ~notices, "unknown_folder")
        .when(name.startswith(".") | name.startswith("~$"), "hidden")
        .when(~F.coalesce(used, F.lit(False)), "not_used")
        .when(F.col("chosen").isNull(), "superseded")
        .when(F.col("n_lines").isNull(), "empty")
        .otherwise(F.coalesce("status", F.lit("read")))
    )
    every = files.select("file_id", "file_path", "folder", "file_name")
    for part in (chosen, length, outcome, paid):
        every = every.join(part, "file_id", "left")
    return every.select(
        "file_id", "file_path", status.alias("status"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.when(spends, F.coalesce("n", F.lit(0))).alias("n_payments"),
        F.when(spends, F.coalesce("spend", F.lit(0.0))).alias("spend"),
    )
