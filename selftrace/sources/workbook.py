"""Spreadsheet workbooks (.xlsx / .xlsm): one named sheet of each file, first row as header.

Files are listed and read by Spark's ``binaryFile`` source, so many workbooks spread
over tasks; each is decoded in ``mapInPandas`` with the standard library (a workbook
is a zip of XML parts).  A sheet is read as a stream and passed on in pieces of
``PIECE_ROWS`` rows, so its length doesn't matter.  Cells come out as text, dates in ISO
form, and are typed by Spark afterwards; no step depends on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_ROWS = 5000


def _decoder(sheet: str, columns: list[str]):
    """Per-batch workbook decoder, built as a closure so workers need only the standard library."""

    def decode(batches):
        import datetime
        import io
        import posixpath
        import re
        import zipfile
        import xml.etree.ElementTree as ET

        import pandas as pandas_lib

        main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        escaped = re.compile("_x([0-9A-Fa-f]{4})_")  # how the format writes control characters
        rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
        pkg = "{http://schemas.openxmlformats.org/package/2006/relationships}"

        def column_index(ref):
            letters = re.match(r"[A-Z]+", ref).group(0)
            index = 0
            for ch in letters:
                index = index * 26 + (ord(ch) - 64)
            return index - 1

        def date_styles(book, names):
            """Numbers of the cell styles that show a number as a date."""
            if "xl/styles.xml" not in names:
                return set()
            styles = ET.fromstring(book.read("xl/styles.xml"))
            # Built-in formats with a day; own formats have a d or y outside quotes and brackets.
            dates = {*range(14, 18), 22}
            for own in styles.iter(f"{main}numFmt"):
                if re.search("[dy]", re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", own.get("formatCode").lower())):
                    dates.add(int(own.get("numFmtId")))
            used = styles.find(f"{main}cellXfs")
            return {str(k) for k, xf in enumerate(used if used is not None else ()) if int(xf.get("numFmtId", 0)) in dates}

        def iso_date(serial, first_day):
            at = first_day + datetime.timedelta(seconds=round(float(serial) * 86400))
            return at.isoformat(" ") if at.time() != datetime.time() else at.date().isoformat()

        def text_of(node):
            return escaped.sub(lambda m: chr(int(m[1], 16)), "".join(t.text or "" for t in node.iter(f"{main}t")))

        def elements(file, tag):
            """Elements of an XML file one at a time; what was read is dropped."""
            above = []
            for event, node in ET.iterparse(file, events=("start", "end")):
                if event == "start":
                    above.append(node)
                    continue
                above.pop()
                if node.tag == f"{main}{tag}":
                    yield node
                    above[-1].clear()

        def sheet_rows(content):
            book = zipfile.ZipFile(io.BytesIO(content))
            names = set(book.namelist())
            workbook = ET.fromstring(book.read("xl/workbook.xml"))
            rid = None
            for node in workbook.iter(f"{main}sheet"):
                if node.get("name") == sheet:
                    rid = node.get(f"{rel_ns}id")
            if rid is None:
                return
            rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
            target = next(r.get("Target") for r in rels.iter(f"{pkg}Relationship") if r.get("Id") == rid)
            part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
            dated = date_styles(book, names)
            counts_from_1904 = any(p.get("date1904") in ("1", "true") for p in workbook.iter(f"{main}workbookPr"))
            first_day = datetime.datetime(1904, 1, 1) if counts_from_1904 else datetime.datetime(1899, 12, 30)
            shared = []
            if "xl/sharedStrings.xml" in names:
                with book.open("xl/sharedStrings.xml") as file:
                    shared = [text_of(item) for item in elements(file, "si")]
            with book.open(part) as file:
                for row in elements(file, "row"):
                    cells = {}
                    for cell in row.iter(f"{main}c"):
                        kind, v = cell.get("t"), cell.find(f"{main}v")
                        value = None if v is None else v.text
                        if kind == "inlineStr":
                            value = text_of(cell)
                        elif kind == "s" and value is not None:
                            value = shared[int(value)]
                        elif kind in (None, "n") and value is not None and cell.get("s") in dated:
                            value = iso_date(value, first_day)
                        cells[column_index(cell.get("r"))] = value
                    yield int(row.get("r")), cells

        fields = ["path", "row_no", *columns]
        for batch in batches:
            held = []
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(bytes(content))
                header = next(rows, (0, {}))[1]
                position = {(name or "").strip(): i for i, name in header.items()}
                for number, cells in rows:
                    if any(v not in (None, "") for v in cells.values()):
                        held.append((path, number - 1, *(cells.get(position.get(c)) for c in columns)))
                    if len(held) >= PIECE_ROWS:
                        yield pandas_lib.DataFrame(held, columns=fields)
                        held = []
            if held:
                yield pandas_lib.DataFrame(held, columns=fields)

    return decode


def scan_workbooks(spark: SparkSession, path: str, sheet: str, schema: T.StructType | str,
                   glob: str = "*.xls[xm]") -> DataFrame:
    """Rows of sheet ``sheet`` of every workbook under ``path``, typed by ``schema``.

    Adds ``path`` (the workbook) and ``row_no`` (data row number, 1 for the first row
    under the header).  Fully blank rows are skipped; text that does not fit a declared
    type becomes NULL.
    """
    fields = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = [f.name for f in fields.fields]
    text_schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("row_no", T.LongType()),
                                *[T.StructField(n, T.StringType()) for n in names]])
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    raw = files.mapInPandas(_decoder(sheet, names), text_schema)
    return raw.select("path", "row_no", *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields.fields])
