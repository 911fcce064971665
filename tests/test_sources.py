"""File sources and sinks: exact round trips in fresh folders."""

import json
import os

from selftrace.jobs.common import read
from selftrace.sources.store import VersionedTable


def test_versioned_table_never_overwrites_what_it_reads(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    v1 = table.write(spark.createDataFrame([(1,)], "k int"))
    current = table.read()
    v2 = table.write(current.unionByName(spark.createDataFrame([(2,)], "k int")))
    assert (v1, v2) == (1, 2)
    assert sorted(r.k for r in table.read().collect()) == [1, 2]
    assert sorted(r.k for r in table.read(v1).collect()) == [1]


def test_versioned_table_ignores_unfinished_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.createDataFrame([(1,)], "k int"))
    # A folder left by a writer that stopped before committing: no _SUCCESS marker.
    (tmp_path / "t" / "v=000000002-stopped").mkdir()
    assert table.current_version() == 1
    assert table.write(spark.createDataFrame([(2,)], "k int")) == 3
    assert [r.k for r in table.read().collect()] == [2]
    replay = table.write(spark.createDataFrame([(5,)], "k int"), version=7)
    again = table.write(spark.createDataFrame([(5,)], "k int"), version=7)
    assert replay == again == 7 and table.read(7).count() == 1


def _workbook(path, sheets):
    """Write a minimal .xlsx: ``sheets`` maps a sheet name to rows of cell values."""
    import zipfile
    from xml.sax.saxutils import escape

    shared = []

    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, (int, float)):
            return f'<c r="{ref}"><v>{value}</v></c>'
        if value.startswith("date:"):
            return f'<c r="{ref}" s="1"><v>{value[5:]}</v></c>'
        if value.startswith("inline:"):
            return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value[7:])}</t></is></c>'
        shared.append(value)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(path, "w") as book:
        entries, rels = [], []
        for n, (name, rows) in enumerate(sheets.items(), start=1):
            body = "".join(f'<row r="{r}">' + "".join(cell(f"{chr(65 + i)}{r}", v) for i, v in enumerate(row))
                           + "</row>" for r, row in enumerate(rows, start=1))
            book.writestr(f"xl/worksheets/sheet{n}.xml", f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
            entries.append(f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>')
            rels.append(f'<Relationship Id="rId{n}" Type="{rel}/worksheet" Target="worksheets/sheet{n}.xml"/>')
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{"".join(entries)}</sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">{"".join(rels)}</Relationships>')
        book.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
                      '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{items}</sst>')


def test_workbooks_one_named_sheet_each(spark, tmp_path):
    from selftrace.sources.workbook import scan_workbooks

    # Made-up spending rows for the test.
    _workbook(tmp_path / "a.xlsx", {
        "Notes": [["ignored"]],
        "Spending Data": [["TransactionID", " Amount ", "Outlet"], [1, 2.5, "Shop"], [None, None, None],
                          [2, "oops", "inline:Café & Bar"]],
    })
    _workbook(tmp_path / "b.xlsx", {"Spending Data": [["Outlet", "TransactionID"], ["Kiosk", 3]]})
    _workbook(tmp_path / "c.xlsx", {"Other": [["TransactionID"], [9]]})
    got = scan_workbooks(spark, str(tmp_path), "Spending Data", "TransactionID bigint, Amount double, Outlet string")
    rows = sorted((r.TransactionID, r.Amount, r.Outlet, r.row_no) for r in got.collect())
    assert rows == [(1, 2.5, "Shop", 1), (2, None, "Café & Bar", 3), (3, None, "Kiosk", 1)]


def test_command_line_runs_one_job(spark, sf_small, tmp_path):
    from selftrace.__main__ import main

    out = str(tmp_path / "counts")
    main(["health.type_counts", sf_small, "--out", out, "--format", "parquet"])
    written = spark.read.parquet(out)
    assert written.columns == ["type", "n_rows"]
    assert written.agg({"n_rows": "sum"}).first()[0] == spark.read.parquet(f"{sf_small}/health_records.parquet").count()


def test_workbook_date_cells_become_dates(spark, tmp_path):
    from datetime import date, datetime

    from selftrace.sources.workbook import scan_workbooks

    _workbook(tmp_path / "d.xlsx", {"Data": [["Day", "At", "Amount"], ["date:45292", "date:45292.5", 45292]]})
    got = scan_workbooks(spark, str(tmp_path), "Data", "Day date, At timestamp, Amount double").first()
    assert (got.Day, got.At, got.Amount) == (date(2024, 1, 1), datetime(2024, 1, 1, 12), 45292.0)
