"""Archive ingest: pick the monthly files, read their dialect and header, and
turn their decoded lines into raw spend and notice rows.

The archive arrives as two tables: ``archive_files`` (one row per uploaded
file with its first 512 bytes) and ``archive_lines`` (the decoded text lines
of the CSV files). Everything below is a DataFrame job over those tables:
the per-file decisions (which file, which separator, which header line,
which column holds which field) are small aggregates keyed by ``file_id``,
and the rows themselves are produced by one split of every data line, so
the work is spread over all lines rather than done file by file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Publisher folders of the full layout (all eleven fields, header row),
# the short positional layout, and the tender-portal notices.
FULL_LAYOUT_FOLDERS = ("northfield_trust", "marsh_valley_board")
SHORT_LAYOUT_FOLDERS = ("westshire_council",)
NOTICE_FOLDER = "tender_portal"

# Tender-portal relations that carry notice, award and supplier fields.
NOTICE_FILES = ("main.csv", "awards.csv", "awards_suppliers.csv")

# Extensions of monthly spend uploads: plain CSV and spreadsheet workbooks.
SPEND_EXTENSIONS = ("csv", "xlsx", "xls")

# Header spellings of each standard spend field, already normalised
# (lower case, non-alphanumeric runs as one space).
HEADER_ALIASES: Mapping[str, Sequence[str]] = {
    "department_family": ("department family", "department of health", "department"),
    "entity": ("entity",),
    "date": ("date", "date of payment", "payment date", "date paid", "transaction date"),
    "expense_type": (
        "expense type", "expense type for report", "expenditure type",
        "nature of spend", "9an level 9 account name",
    ),
    "expense_area": ("expense area", "expense area for report"),
    "supplier": ("supplier", "supplier name"),
    "transaction_number": ("transaction number", "transaction no"),
    "amount": ("ap amount", "amount", "ap amount gbp", "analysed gross"),
    "vat_number": ("vat registration number", "vat number", "vat registration no"),
    "invoice_number": ("purchase invoice number", "invoice number", "purchase invoice no"),
    "month": ("month",),
}

# A line is a header when at least this many of its cells are known spellings.
HEADER_MIN_MATCHES = 3
# Lines examined for the header and the separator.
HEADER_SCAN_LINES = 6
SEPARATOR_SCAN_LINES = 5

# Column order of the raw tables the loaders read.
FULL_LAYOUT_COLUMNS = (
    "_dataset_source", "department_family", "entity", "date", "expense_type",
    "expense_area", "supplier", "transaction_number", "amount", "vat_number",
    "invoice_number", "_source_file",
)
# Fields of a header-less short-layout file, by position.
SHORT_POSITIONAL_FIELDS = (
    "department_family", "entity", "date", "expense_type",
    "expense_area", "supplier", "amount", "month",
)
SHORT_LAYOUT_COLUMNS = (
    "_dataset_source", "_source_file", "entity", "date", "expense_type",
    "expense_area", "supplier", "amount", "month",
)

# cp1252 leaves these five bytes undefined, so a head holding one is Latin-1.
_CP1252_UNDEFINED = ("81", "8D", "8F", "90", "9D")


# ---- file selection ---------------------------------------------------------

def select_source_files(
    files: DataFrame,
    spend_folders: Sequence[str] = FULL_LAYOUT_FOLDERS + SHORT_LAYOUT_FOLDERS,
    notice_folder: str = NOTICE_FOLDER,
    notice_files: Sequence[str] = NOTICE_FILES,
) -> DataFrame:
    """Files that feed ingest: one per publisher month, plus the notice relations.

    Hidden (``.``) and lock (``~$``) files and unknown folders are ignored.
    Spend files group by (folder, directory, lower-cased stem); a group keeps
    its CSV, else its workbook, and among equals the smallest path. The
    choice is one window over the listing, so no file list reaches the driver.
    """
    name = F.col("file_name")
    visible = ~(name.startswith(".") | name.startswith("~$"))
    ext = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    listing = files.where(visible).select(
        "file_id", "file_path", "folder", "file_name", ext.alias("_ext")
    )
    notices = listing.where(
        (F.col("folder") == notice_folder) & name.isin(*notice_files)
    ).select("file_id", "file_path", "folder", "file_name", F.lit("notice").alias("kind"))

    from pyspark.sql import Window

    spend = listing.where(F.col("folder").isin(*spend_folders) & F.col("_ext").isin(*SPEND_EXTENSIONS))
    directory = F.regexp_extract(F.col("file_path"), r"^(.*)/[^/]*$", 1)
    stem = F.lower(F.regexp_replace(name, r"\.[^.]*$", ""))
    w = Window.partitionBy("folder", "_dir", "_stem").orderBy(
        F.when(F.col("_ext") == "csv", 0).otherwise(1), F.col("file_path")
    )
    chosen = (
        spend.withColumns({"_dir": directory, "_stem": stem})
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("file_id", "file_path", "folder", "file_name", F.lit("spend").alias("kind"))
    )
    return chosen.unionByName(notices)


# ---- dialect ----------------------------------------------------------------

def _spaced_hex(binary: Column) -> Column:
    """Bytes as upper-case hex pairs, each followed by one space."""
    return F.regexp_replace(F.hex(binary), "(..)", "$1 ")


def _drop_incomplete_tail(spaced: Column) -> Column:
    """Remove a UTF-8 sequence cut off by the end of the head."""
    tail = (
        r"(?:(?:C[2-9A-F]|D[0-9A-F]) |E[0-9A-F] (?:[89AB][0-9A-F] )?"
        r"|F[0-4] (?:[89AB][0-9A-F] ){0,2})$"
    )
    return F.regexp_replace(spaced, tail, "")


def _lines(text: Column) -> Column:
    return F.split(text, r"\r\n|\r|\n")


def separator_of(first_lines: Column) -> Column:
    """'tab' when the lines hold more tabs than commas, else 'comma'."""
    joined = F.array_join(first_lines, "\n")
    tabs = F.length(joined) - F.length(F.regexp_replace(joined, "\t", ""))
    commas = F.length(joined) - F.length(F.regexp_replace(joined, ",", ""))
    return F.when(tabs > commas, F.lit("tab")).otherwise(F.lit("comma"))


def detect_file_dialect(files: DataFrame) -> DataFrame:
    """Separator and text encoding of every CSV file from its first bytes.

    Encoding: the first of utf-8, utf-8-sig (a BOM), cp1252 and latin-1 that
    decodes the head, ignoring a multi-byte sequence cut off at the end.
    Separator: tabs against commas in the first five lines; tabs and commas
    are single ASCII bytes in all four encodings, so the count is exact
    before decoding.
    """
    spaced = _spaced_hex(F.col("head"))
    trimmed = F.regexp_replace(_drop_incomplete_tail(spaced), " ", "")
    valid_utf8 = F.expr("is_valid_utf8(cast(unhex(_trimmed) as string))")
    undefined = "|".join(_CP1252_UNDEFINED)
    cp1252_ok = ~spaced.rlike(rf"(^| )({undefined}) ")
    encoding = (
        F.when(F.length("head") == 0, F.lit("utf-8"))
        .when(valid_utf8 & F.col("_spaced").startswith("EF BB BF "), F.lit("utf-8-sig"))
        .when(valid_utf8, F.lit("utf-8"))
        .when(cp1252_ok, F.lit("cp1252"))
        .otherwise(F.lit("latin-1"))
    )
    text = F.expr("decode(head, 'ISO-8859-1')")
    csv = files.where(F.lower(F.col("file_name")).endswith(".csv"))
    return (
        csv.select("file_id", "head", spaced.alias("_spaced"), trimmed.alias("_trimmed"))
        .select(
            "file_id",
            separator_of(F.slice(_lines(text), 1, SEPARATOR_SCAN_LINES)).alias("separator"),
            encoding.alias("encoding"),
        )
    )


# ---- cells and headers ------------------------------------------------------

def line_separators(lines: DataFrame) -> DataFrame:
    """Per file, the separator character decided from lines 0-4."""
    first = lines.where(F.col("line_no") < SEPARATOR_SCAN_LINES)
    per_file = first.groupBy("file_id").agg(
        F.sum(F.length("text") - F.length(F.regexp_replace("text", "\t", ""))).alias("_tabs"),
        F.sum(F.length("text") - F.length(F.regexp_replace("text", ",", ""))).alias("_commas"),
    )
    return per_file.select(
        "file_id",
        F.when(F.col("_tabs") > F.col("_commas"), F.lit("\t")).otherwise(F.lit(",")).alias("sep"),
    )


def split_cells(text: Column, sep: Column) -> Column:
    """Cells of a line separated by tabs or commas, honouring double quotes.

    Separators inside a pair of quotes don't split; each cell then loses its
    surrounding quotes and doubled quotes become one. A quote without a partner is
    an ordinary character. Each cell is matched once, from left to right.
    """
    cells = lambda s: F.regexp_extract_all(
        F.concat(F.lit(s), text), F.lit(f'{s}((?:[^"{s}]++|"[^"]*+"|")*+)'), F.lit(1)
    )
    return F.transform(
        F.when(sep == "\t", cells("\t")).otherwise(cells(",")),
        lambda c: F.regexp_replace(F.regexp_replace(c, r'^\s*"(.*)"\s*$', "$1"), '""', '"'),
    )


def normalise_header(cell: Column) -> Column:
    """Lower-case, non-alphanumeric runs to one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(cell), "[^0-9a-z]+", " "))


def alias_table(spark, aliases: Mapping[str, Sequence[str]] = HEADER_ALIASES) -> DataFrame:
    """(alias, field) rows; a few dozen, broadcast by construction."""
    rows = [(a, f) for f, names in aliases.items() for a in names]
    return F.broadcast(spark.createDataFrame(rows, "alias string, field string"))


def _head_cells(lines: DataFrame, separators: DataFrame | None = None) -> DataFrame:
    """Cells of lines 0-5 of every file: file_id, line_no, pos, cell, norm."""
    separators = line_separators(lines) if separators is None else separators
    head = lines.where(F.col("line_no") < HEADER_SCAN_LINES).join(separators, "file_id")
    return head.select(
        "file_id", "line_no",
        F.posexplode(split_cells(F.col("text"), F.col("sep"))).alias("pos", "cell"),
    ).withColumn("norm", normalise_header(F.col("cell")))


def detect_header_row(
    lines: DataFrame, aliases: Mapping[str, Sequence[str]] = HEADER_ALIASES, separators: DataFrame | None = None
) -> DataFrame:
    """The first of lines 0-5 with at least three known header cells, or NULL.

    ``n_matches`` is the number of matching cells on the header line; for a
    file without a header it is the best count seen on its first lines.
    ``separators`` (file_id, sep) are detected if not given.
    """
    cells = _head_cells(lines, separators)
    known = alias_table(lines.sparkSession, aliases).select(F.col("alias").alias("norm")).distinct()
    hits = cells.join(F.broadcast(known), "norm", "left_semi").groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_line = cells.select("file_id", "line_no").distinct().join(hits, ["file_id", "line_no"], "left").fillna(0, ["n"])
    best = per_line.groupBy("file_id").agg(
        F.min(F.when(F.col("n") >= HEADER_MIN_MATCHES, F.col("line_no"))).alias("header_row"),
        F.max("n").alias("_max_n"),
    )
    on_header = per_line.select("file_id", F.col("line_no").alias("header_row"), F.col("n").alias("_hn"))
    return best.join(on_header, ["file_id", "header_row"], "left").select(
        "file_id",
        F.col("header_row").cast("int").alias("header_row"),
        F.coalesce("_hn", "_max_n").cast("int").alias("n_matches"),
    )


def map_header_aliases(
    lines: DataFrame,
    headers: DataFrame | None = None,
    aliases: Mapping[str, Sequence[str]] = HEADER_ALIASES,
    separators: DataFrame | None = None,
) -> DataFrame:
    """(file_id, field, pos, header_text) of each recognised header cell;
    the leftmost cell wins a field."""
    if headers is None:
        headers = detect_header_row(lines, aliases, separators)
    cells = _head_cells(lines, separators).join(
        headers.where(F.col("header_row").isNotNull()).select(
            "file_id", F.col("header_row").alias("line_no")
        ),
        ["file_id", "line_no"],
    )
    table = alias_table(lines.sparkSession, aliases).select(F.col("alias").alias("norm"), "field")
    mapped = cells.join(table, "norm")
    return mapped.groupBy("file_id", "field").agg(
        F.min(F.struct("pos", "cell")).alias("_first")
    ).select(
        "file_id", "field",
        F.col("_first.pos").cast("int").alias("pos"),
        F.col("_first.cell").alias("header_text"),
    )


# ---- consolidation ----------------------------------------------------------

def _drop_zero_time(date: Column) -> Column:
    """ISO dates published with a midnight time lose the time part only."""
    return F.regexp_replace(date, r"^(\d{4}-\d{2}-\d{2})[ T]00:00:00(?:\.0+)?$", "$1")


def _data_cells(files: DataFrame, lines: DataFrame, start: DataFrame) -> DataFrame:
    """Split data lines of ``files`` after their first data line index.

    ``start`` gives per file the first data line (``_first``). Blank lines
    are skipped, as a CSV reader does.
    """
    seps = line_separators(lines)
    body = (
        lines.join(files.select("file_id", "file_path", "folder"), "file_id")
        .join(start, "file_id")
        .where(F.col("line_no") >= F.col("_first"))
        .where(F.length(F.trim("text")) > 0)
        .join(seps, "file_id")
    )
    return body.withColumn("_cells", split_cells(F.col("text"), F.col("sep")))


def _cell(pos_col: str) -> Column:
    v = F.get(F.col("_cells"), F.col(pos_col))
    return F.when(v == "", F.lit(None)).otherwise(v)


def consolidate_spend_files(
    files: DataFrame,
    lines: DataFrame,
    folders: Sequence[str] = FULL_LAYOUT_FOLDERS,
    aliases: Mapping[str, Sequence[str]] = HEADER_ALIASES,
) -> DataFrame:
    """Raw full-layout spend rows from the selected CSV files of ``folders``.

    A file's header is its detected header line, else line 0 (then mapped by
    the spellings it holds). Files with no supplier or no amount column are
    skipped. Each field is the cell at the position its header maps to, so
    one pass over the lines builds every row; the field positions are a
    small per-file table joined by ``file_id``.
    """
    chosen = select_source_files(files).where(
        (F.col("kind") == "spend") & F.col("folder").isin(*folders) & F.lower("file_name").endswith(".csv")
    )
    sel_lines = lines.join(chosen.select("file_id"), "file_id", "left_semi")
    headers = detect_header_row(sel_lines, aliases).select(
        "file_id", F.coalesce("header_row", F.lit(0)).alias("header_row")
    )
    mapping = map_header_aliases(sel_lines, headers, aliases)
    fields = [c for c in FULL_LAYOUT_COLUMNS if not c.startswith("_")]
    positions = mapping.groupBy("file_id").pivot("field", fields).agg(F.first("pos"))
    usable = positions.where(F.col("supplier").isNotNull() & F.col("amount").isNotNull())
    start = headers.select("file_id", (F.col("header_row") + 1).alias("_first"))
    body = _data_cells(chosen, sel_lines, start).join(
        usable.select("file_id", *[F.col(f).alias(f"_p_{f}") for f in fields]), "file_id"
    )
    out = body.select(
        F.col("folder").alias("_dataset_source"),
        *[_cell(f"_p_{f}").alias(f) for f in fields],
        F.col("file_path").alias("_source_file"),
        "file_id", "line_no",
    )
    return out.withColumn("date", _drop_zero_time(F.col("date")))


def consolidate_positional_files(
    files: DataFrame,
    lines: DataFrame,
    folders: Sequence[str] = SHORT_LAYOUT_FOLDERS,
    aliases: Mapping[str, Sequence[str]] = HEADER_ALIASES,
) -> DataFrame:
    """Raw short-layout spend rows; header-less files map the first eight
    cells by position, files with a header map cells by their spellings."""
    chosen = select_source_files(files).where(
        (F.col("kind") == "spend") & F.col("folder").isin(*folders) & F.lower("file_name").endswith(".csv")
    )
    sel_lines = lines.join(chosen.select("file_id"), "file_id", "left_semi")
    headers = detect_header_row(sel_lines, aliases).select("file_id", "header_row")
    mapping = map_header_aliases(sel_lines, headers, aliases)
    fields = list(SHORT_POSITIONAL_FIELDS)
    by_header = mapping.groupBy("file_id").pivot("field", fields).agg(F.first("pos"))
    positional = headers.where(F.col("header_row").isNull()).select(
        "file_id", *[F.lit(i).alias(f) for i, f in enumerate(fields)]
    )
    positions = by_header.unionByName(positional)
    start = headers.select(
        "file_id", F.coalesce(F.col("header_row") + 1, F.lit(0)).alias("_first")
    )
    body = _data_cells(chosen, sel_lines, start).join(
        positions.select("file_id", *[F.col(f).alias(f"_p_{f}") for f in fields]), "file_id"
    )
    keep = [c for c in SHORT_LAYOUT_COLUMNS if not c.startswith("_")]
    out = body.select(
        F.col("folder").alias("_dataset_source"),
        F.col("file_path").alias("_source_file"),
        *[_cell(f"_p_{f}").alias(f) for f in keep],
        "file_id", "line_no",
    )
    return out.withColumn("date", _drop_zero_time(F.col("date")))


# Columns of the tender-portal relations that the notice loader reads; the result always has them.
NOTICE_COLUMNS = (
    "id", "date", "buyer_name", "tender_id", "tender_title", "tender_description",
    "tender_value_amount", "tender_procurementMethod", "tender_mainProcurementCategory",
)


def consolidate_notice_files(
    files: DataFrame,
    lines: DataFrame,
    columns: Sequence[str] = NOTICE_COLUMNS,
    folder: str = NOTICE_FOLDER,
    relations: Sequence[str] = NOTICE_FILES,
) -> DataFrame:
    """Raw notice rows of the selected tender-portal relations of all years.

    A relation file's header is its first line holding a ``tender_id`` cell,
    wherever it stands (title lines may come before it), else its first line.
    Columns are matched by header name, so files whose columns move or go
    missing between years line up, and a column a file lacks is NULL: the
    by-name union of all files, done as one pass over the lines with a small
    per-file position table. ``columns`` come first and always exist; every
    other named column of any file follows, in order of name. The health filter
    is left to the notice loader, which applies it to every row.
    """
    chosen = select_source_files(files).where(
        (F.col("kind") == "notice") & (F.col("folder") == folder) & F.col("file_name").isin(*relations)
    )
    sel_lines = lines.join(chosen.select("file_id"), "file_id", "left_semi")
    likely = sel_lines.where(F.col("text").contains("tender_id")).join(line_separators(sel_lines), "file_id")
    titled = likely.where(F.array_contains(split_cells(F.col("text"), F.col("sep")), "tender_id"))
    first = sel_lines.groupBy("file_id").agg(F.min("line_no").alias("_top"))
    header_line = first.join(titled.groupBy("file_id").agg(F.min("line_no").alias("_titled")), "file_id", "left").select(
        "file_id", F.coalesce("_titled", "_top").alias("header_row")
    )
    header_text = sel_lines.join(header_line, "file_id").where(F.col("line_no") == F.col("header_row"))
    named = header_text.join(line_separators(sel_lines), "file_id").select(
        "file_id", F.posexplode(split_cells(F.col("text"), F.col("sep"))).alias("pos", "cell")
    )
    taken = [*columns, "_source_file", "file_id", "line_no", ""]
    others = named.where(~F.col("cell").isin(taken)).select("cell").distinct().orderBy("cell")
    columns = [*columns, *(r.cell for r in others.collect())]  # names of columns, not rows
    positions = named.groupBy("file_id").pivot("cell", list(columns)).agg(F.min("pos"))
    start = header_line.select("file_id", (F.col("header_row") + 1).alias("_first"))
    body = _data_cells(chosen, sel_lines, start).join(
        positions.select("file_id", *[F.col(f"`{c}`").alias(f"_p{i}") for i, c in enumerate(columns)]), "file_id"
    )
    amount = "tender_value_amount"
    out = body.select(
        F.col("file_path").alias("_source_file"),
        *[_cell(f"_p{i}").alias(c) for i, c in enumerate(columns)],
        "file_id", "line_no",
    )
    if amount in columns:
        out = out.withColumn(amount, F.col(amount).try_cast("double"))
    return out
