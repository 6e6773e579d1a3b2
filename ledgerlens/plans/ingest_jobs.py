"""Jobs of the archive-to-raw stage, with DuckDB statements of the ones SQL can state.

The statements are written independently of the Spark code: they check
UTF-8 with a byte-pattern regex over hex text rather than a decoder, and
split cells with a match-all pattern rather than a split on look-ahead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import archive, spend_files
from ledgerlens.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_files")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_lines")


def run_select_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.select_source_files(_files(spark, tables_dir))


def run_detect_file_dialect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.detect_file_dialect(_files(spark, tables_dir))


def run_detect_header_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.detect_header_row(_lines(spark, tables_dir))


def run_map_header_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.map_header_aliases(_lines(spark, tables_dir))


def run_consolidate_spend_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.consolidate_spend_files(_files(spark, tables_dir), _lines(spark, tables_dir))


def run_consolidate_positional_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.consolidate_positional_files(_files(spark, tables_dir), _lines(spark, tables_dir))


def run_consolidate_notice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.consolidate_notice_files(_files(spark, tables_dir), _lines(spark, tables_dir))


def ingest_archive_to_raw(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write the three raw tables (Parquet) under ``out_dir`` from the archive's text files and workbooks.

    Returns the written paths by table name. The raw tables carry the same
    columns as the ones the loaders read, plus ``file_id`` and ``line_no``
    lineage, so a rebuild can tell which file every row came from.
    """
    files, lines = _files(spark, tables_dir), _lines(spark, tables_dir)
    books = spend_files.read_spend_files(files, read_table(spark, tables_dir, "workbook_lines"), workbooks=True).rows

    def with_books(text_rows: DataFrame, folders: Sequence[str]) -> DataFrame:
        return text_rows.unionByName(books.where(F.col("_dataset_source").isin(*folders)).select(text_rows.columns))

    outputs = {
        "spend_raw": with_books(archive.consolidate_spend_files(files, lines), archive.FULL_LAYOUT_FOLDERS),
        "spend_short_raw": with_books(archive.consolidate_positional_files(files, lines), archive.SHORT_LAYOUT_FOLDERS),
        "notices_raw": archive.consolidate_notice_files(files, lines),
    }
    paths = {}
    for name, df in outputs.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def run_ingest_archive_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw tables into a fresh output folder and report per table
    its path and row count (counted back from the written files)."""
    from ledgerlens.session import new_output_path

    paths = ingest_archive_to_raw(spark, tables_dir, new_output_path(spark, "raw"))
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), F.lit(p).alias("path"), "n_rows"
        )
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_load_workbook_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of the months that were published only as a workbook, as common rows."""
    books = read_table(spark, tables_dir, "workbook_lines")
    return spend_files.read_spend_files(_files(spark, tables_dir), books, workbooks=True).payments()


def run_archive_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the archive with what was read from it, or why it was skipped."""
    books = read_table(spark, tables_dir, "workbook_lines")
    return spend_files.archive_ingest_report(_files(spark, tables_dir), _lines(spark, tables_dir), books)


def _alias_values() -> str:
    rows = [f"('{a}', '{f}')" for f, names in archive.HEADER_ALIASES.items() for a in names]
    return "VALUES " + ", ".join(rows)


SELECT_SOURCE_FILES_SQL = """
WITH listing AS (
  SELECT file_id, file_path, folder, file_name,
         lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) AS ext,
         regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS dir,
         lower(regexp_replace(file_name, '\\.[^.]*$', '')) AS stem
  FROM archive_files
  WHERE NOT (starts_with(file_name, '.') OR starts_with(file_name, '~$'))
), spend AS (
  SELECT *, row_number() OVER (
      PARTITION BY folder, dir, stem
      ORDER BY CASE WHEN ext = 'csv' THEN 0 ELSE 1 END, file_path) AS rn
  FROM listing
  WHERE folder IN ('northfield_trust', 'marsh_valley_board', 'westshire_council')
    AND ext IN ('csv', 'xlsx', 'xls')
)
SELECT file_id, file_path, folder, file_name, 'spend' AS kind FROM spend WHERE rn = 1
UNION ALL
SELECT file_id, file_path, folder, file_name, 'notice' AS kind FROM listing
WHERE folder = 'tender_portal' AND file_name IN ('main.csv', 'awards.csv', 'awards_suppliers.csv')
"""

DETECT_FILE_DIALECT_SQL = """
WITH f AS (
  SELECT file_id, octet_length(head) AS n,
         regexp_replace(hex(head), '(..)', '\\1 ', 'g') AS sp
  FROM archive_files WHERE lower(file_name) LIKE '%.csv'
), t AS (
  SELECT *,
    regexp_replace(sp, '(?:(?:C[2-9A-F]|D[0-9A-F]) |E[0-9A-F] (?:[89AB][0-9A-F] )?|F[0-4] (?:[89AB][0-9A-F] ){0,2})$', '') AS tr,
    array_to_string((regexp_split_to_array(sp, '0D 0A |0D |0A '))[1:5], '') AS first5
  FROM f
), v AS (
  SELECT *,
    regexp_full_match(tr, '(?:[0-7][0-9A-F] |(?:C[2-9A-F]|D[0-9A-F]) [89AB][0-9A-F] |E0 [AB][0-9A-F] [89AB][0-9A-F] |(?:E[1-9A-CEF]) [89AB][0-9A-F] [89AB][0-9A-F] |ED [89][0-9A-F] [89AB][0-9A-F] |F0 [9AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] )*') AS utf8,
    regexp_matches(sp, '(^| )(81|8D|8F|90|9D) ') AS cp_bad,
    (length(first5) - length(replace(first5, '09 ', ''))) / 3 AS tabs,
    (length(first5) - length(replace(first5, '2C ', ''))) / 3 AS commas
  FROM t
)
SELECT file_id,
  CASE WHEN tabs > commas THEN 'tab' ELSE 'comma' END AS separator,
  CASE WHEN n = 0 THEN 'utf-8'
       WHEN utf8 AND starts_with(sp, 'EF BB BF ') THEN 'utf-8-sig'
       WHEN utf8 THEN 'utf-8'
       WHEN NOT cp_bad THEN 'cp1252'
       ELSE 'latin-1' END AS encoding
FROM v
"""

_HEAD_CELLS_CTE = """
seps AS (
  SELECT file_id,
    CASE WHEN sum(length(text) - length(replace(text, chr(9), '')))
            > sum(length(text) - length(replace(text, ',', '')))
         THEN chr(9) ELSE ',' END AS sep
  FROM archive_lines WHERE line_no < 5 GROUP BY file_id
), split AS (
  SELECT l.file_id, l.line_no,
    CASE WHEN s.sep = ',' THEN regexp_extract_all(',' || l.text, ',("(?:[^"]|"")*"|[^,]*)', 1)
         ELSE regexp_extract_all(chr(9) || l.text, '\\t("(?:[^"]|"")*"|[^\\t]*)', 1) END AS cells
  FROM archive_lines l JOIN seps s USING (file_id)
  WHERE l.line_no < 6
), raw_cells AS (
  SELECT file_id, line_no, unnest(cells) AS raw, generate_subscripts(cells, 1) - 1 AS pos FROM split
), cells AS (
  SELECT file_id, line_no, pos,
    replace(regexp_replace(raw, '^\\s*"(.*)"\\s*$', '\\1'), '""', '"') AS cell
  FROM raw_cells
), normed AS (
  SELECT *, trim(regexp_replace(lower(cell), '[^0-9a-z]+', ' ', 'g')) AS norm FROM cells
), aliases(alias, field) AS (""" + _alias_values() + """
), per_line AS (
  SELECT file_id, line_no, count(a.alias) AS n
  FROM normed LEFT JOIN (SELECT DISTINCT alias FROM aliases) a ON normed.norm = a.alias
  GROUP BY file_id, line_no
), headers AS (
  SELECT file_id,
    min(CASE WHEN n >= 3 THEN line_no END) AS header_row,
    max(n) AS max_n
  FROM per_line GROUP BY file_id
)"""

DETECT_HEADER_ROW_SQL = "WITH " + _HEAD_CELLS_CTE + """
SELECT h.file_id, CAST(h.header_row AS INTEGER) AS header_row,
  CAST(coalesce(p.n, h.max_n) AS INTEGER) AS n_matches
FROM headers h LEFT JOIN per_line p ON p.file_id = h.file_id AND p.line_no = h.header_row
"""

MAP_HEADER_ALIASES_SQL = "WITH " + _HEAD_CELLS_CTE + """
, mapped AS (
  SELECT n.file_id, a.field, n.pos, n.cell,
    row_number() OVER (PARTITION BY n.file_id, a.field ORDER BY n.pos) AS rn
  FROM normed n
  JOIN headers h ON h.file_id = n.file_id AND h.header_row = n.line_no
  JOIN aliases a ON a.alias = n.norm
)
SELECT file_id, field, CAST(pos AS INTEGER) AS pos, cell AS header_text FROM mapped WHERE rn = 1
"""
