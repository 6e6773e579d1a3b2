"""Archive consolidation checked against Python's csv module on the same lines."""

import csv
import re

import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.sources import archive, spend_files
from ledgerlens.sources.tables import read_table


def _norm(cell: str) -> str:
    return re.sub(r"[^0-9a-z]+", " ", cell.lower()).strip()


def _expected_spend_rows(files: pd.DataFrame, lines: pd.DataFrame, folders) -> list:
    """Rows of the full-layout files, parsed file by file with csv.reader."""
    lookup = {a: f for f, names in archive.HEADER_ALIASES.items() for a in names}
    chosen = files[files["folder"].isin(folders) & files["file_name"].str.lower().str.endswith(".csv")]
    rows = []
    for _, f in chosen.iterrows():
        text = lines[lines["file_id"] == f["file_id"]].sort_values("line_no")
        head = text[text["line_no"] < 5]["text"]
        tabs = sum(t.count("\t") for t in head)
        commas = sum(t.count(",") for t in head)
        sep = "\t" if tabs > commas else ","
        parsed = [(n, next(csv.reader([t], delimiter=sep))) for n, t in zip(text["line_no"], text["text"])]
        header_at = None
        for n, cells in parsed:
            if n < 6 and sum(_norm(c) in lookup for c in cells) >= 3:
                header_at = n
                break
        if header_at is None:
            header_at = 0
        header = dict(parsed)[header_at]
        pos = {}
        for i, c in enumerate(header):
            field = lookup.get(_norm(c))
            if field and field not in pos:
                pos[field] = i
        if "supplier" not in pos or "amount" not in pos:
            continue
        for n, cells in parsed:
            if n <= header_at or not "".join(cells).strip():
                continue
            def cell(field):
                i = pos.get(field)
                v = cells[i] if i is not None and i < len(cells) else ""
                return v if v != "" else None
            rows.append((int(f["file_id"]), int(n), cell("supplier"), cell("amount"), cell("entity")))
    return sorted(rows, key=lambda r: (r[0], r[1]))


def test_consolidated_spend_rows_match_a_csv_parser(spark, sf01):
    files = read_table(spark, sf01, "archive_files")
    lines = read_table(spark, sf01, "archive_lines")
    selected = archive.select_source_files(files).where("kind = 'spend'").select("file_id")
    got = archive.consolidate_spend_files(files, lines).select(
        "file_id", "line_no", "supplier", "amount", "entity"
    ).collect()
    got = sorted((int(r[0]), int(r[1]), r[2], r[3], r[4]) for r in got)
    files_pdf = files.join(selected, "file_id", "left_semi").select("file_id", "folder", "file_name").toPandas()
    lines_pdf = lines.join(selected, "file_id", "left_semi").toPandas()
    want = _expected_spend_rows(files_pdf, lines_pdf, archive.FULL_LAYOUT_FOLDERS)
    assert len(got) == len(want)
    assert got == want


def test_header_less_short_files_map_by_position(spark, sf01):
    files = read_table(spark, sf01, "archive_files")
    lines = read_table(spark, sf01, "archive_lines")
    headers = archive.detect_header_row(lines).where("header_row IS NULL").select("file_id")
    rows = archive.consolidate_positional_files(files, lines).join(headers, "file_id", "left_semi")
    sample = rows.select("file_id", "line_no", "supplier", "amount", "month").collect()
    raw = {(r.file_id, r.line_no): r.text for r in lines.join(headers, "file_id", "left_semi").collect()}
    for r in sample:
        text = raw[(r.file_id, r.line_no)]
        sep = "\t" if text.count("\t") > text.count(",") else ","
        cells = next(csv.reader([text], delimiter=sep))
        # title lines are shorter than a data line; missing cells are NULL
        cells += [""] * (8 - len(cells))
        assert (cells[5] or None) == r.supplier
        assert (cells[6] or None) == r.amount


def test_notice_files_keep_every_column_and_late_headers(spark):
    names = {1: "main.csv", 2: "awards.csv", 3: "awards.csv"}
    files = [(k, f"tender_portal/202{k}/{n}", "tender_portal", n) for k, n in names.items()]
    # Made-up notice files: seven title lines before a header, a column of its own, and no tender_id at all.
    texts = {
        1: [*["title"] * 7, "tender_id,buyer_name", "T1,NHS"],
        2: ["description,tender_id", '"beds, new",T2'],
        3: ["buyer_name,award.value", "Trust,5"],
    }
    lines = [(k, i, t) for k, ts in texts.items() for i, t in enumerate(ts)]
    got = archive.consolidate_notice_files(
        spark.createDataFrame(files, "file_id long, file_path string, folder string, file_name string"),
        spark.createDataFrame(lines, "file_id long, line_no int, text string"),
    )
    assert set(archive.NOTICE_COLUMNS) < set(got.columns)
    rows = got.select("file_id", "tender_id", "buyer_name", "description", "`award.value`").orderBy("file_id").collect()
    assert [tuple(r) for r in rows] == [(1, "T1", "NHS", None, None), (2, "T2", None, "beds, new", None), (3, None, "Trust", None, "5")]


def test_cells_split_once_from_left_to_right(spark):
    texts = ['a,"b,""c""",d', ",a,,", '"x', 'it"s,b', "", '"a" ,b', ",".join(['"q,r"'] * 3000)]
    want = [["a", 'b,"c"', "d"], ["", "a", "", ""], ['"x'], ['it"s', "b"], [""], ["a", "b"], ["q,r"] * 3000]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    comma, tab = archive.split_cells(df.text, F.lit(",")), archive.split_cells(F.replace(df.text, F.lit(","), F.lit("\t")), F.lit("\t"))
    got = df.select("k", comma.alias("comma"), tab.alias("tab")).orderBy("k").collect()
    assert [r.comma for r in got] == want
    assert [r.tab for r in got] == [[c.replace(",", "\t") for c in cells] for cells in want]


def test_every_file_is_accounted_for(spark):
    # Made-up archive: each way of being skipped, and three files that are read.
    head = "Date,Entity,Supplier,Amount,Expense Type"
    full, short = "northfield_trust", "westshire_council"
    listing = {
        1: (full, "Spend_01.csv", "text", [head, "2021-01-05,Trust,Acme,10,Drugs", ",,,,", "2021-01-06,Trust,Acme,x,Drugs"]),
        2: (full, "spend_01.xlsx", "book", [head, "2021-01-05,Trust,Acme,10,Drugs"]),
        3: (full, "Spend_02.xlsx", "book", ["Title", head, '2021-02-05,Trust,"Acme, Ltd","1,000",Drugs,surplus', head]),
        4: (full, "Spend_03.xls", "book", ["a,b,c", "1,2,3"]),
        5: (full, "Spend_04.xlsx", "book", ["Date,Entity,Amount,Expense Type", "2021-04-05,Trust,5,Drugs"]),
        6: (full, "Spend_05.csv", "text", []),
        7: (short, "Spend_06.xlsx", "book", ["Dept,Unit,05/06/2021,Care,Area,Carer,20,Jun-21", "Dept,Unit,06/06/2021"]),
        8: (full, "~$Spend_02.xlsx", "book", ["x"]), 9: (full, "notes.txt", "text", ["x"]), 10: ("elsewhere", "a.csv", "text", [head]),
        11: ("tender_portal", "main.csv", "text", ["tender_id", "T1"]), 12: ("tender_portal", "parties.csv", "text", ["id"]),
        13: (None, ".hidden", "text", []),
    }
    files = [(k, f"{folder}/2021/{name}", folder, name) for k, (folder, name, *_) in listing.items()]
    lines = {kind: [(k, i, t) for k, (_, _, of, texts) in listing.items() if of == kind for i, t in enumerate(texts)] for kind in ("text", "book")}
    frames = [spark.createDataFrame(lines[kind], "file_id long, line_no int, text string") for kind in ("text", "book")]
    files = spark.createDataFrame(files, "file_id long, file_path string, folder string, file_name string")
    got = {r.file_id: (r.status, r.n_lines, r.n_payments, r.spend) for r in spend_files.archive_ingest_report(files, *frames).collect()}
    assert got == {
        1: ("read", 4, 1, 10.0), 2: ("superseded", 2, 0, 0.0), 3: ("read", 4, 1, 1000.0), 4: ("no_header", 2, 0, 0.0),
        5: ("no_supplier_or_amount", 2, 0, 0.0), 6: ("empty", 0, 0, 0.0), 7: ("read", 2, 1, 20.0), 8: ("hidden", 1, 0, 0.0),
        9: ("not_used", 1, 0, 0.0), 10: ("unknown_folder", 1, None, None), 11: ("read", 2, None, None), 12: ("not_used", 1, None, None),
        13: ("unknown_folder", 0, None, None),
    }
    rows = spend_files.read_spend_files(files, frames[1], workbooks=True).payments().orderBy("file_id").collect()
    assert [(r.file_id, r.source, r.supplier, r.amount, r.category) for r in rows] == [
        (3, full, "ACME, LTD", 1000.0, "Drugs"), (7, short, "CARER", 20.0, "Care"),
    ]
