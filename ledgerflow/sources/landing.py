"""Landed files: tell formats apart by content and read xlsx workbooks.

Files arrive as ``(file_path, content, modified_at, length)`` rows, as Spark's
``binaryFile`` source gives them. A workbook cannot be split, so parallelism is
one file per task slot: the Python below runs per file inside Arrow batches and
only decodes the ZIP container and sheet XML; everything after is DataFrame work.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import zlib
from itertools import islice, takewhile
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Signature of legacy OLE2 compound documents (.xls and friends).
OLE2_MAGIC = "D0CF11E0A1B11AE1"

ROWS_PER_SHEET = 1 << 20  # the most that the format allows

SHEET_ROW_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("sheet_name", T.StringType(), True),
    T.StructField("row_number", T.IntegerType(), True),
    T.StructField("cells", T.ArrayType(T.StringType(), True), True),
])


def read_landing(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path`` as (file_path, content, modified_at, length) rows."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(F.col("path").alias("file_path"), "content",
                     F.col("modificationTime").alias("modified_at"), "length")


def _zip_members(data: bytes | None) -> list[str] | None:
    if not data:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            return z.namelist()
    except (zipfile.BadZipFile, NotImplementedError, ValueError, OSError, EOFError):
        return None


def _format_of(data: bytes | None) -> str:
    members = _zip_members(data)
    if members is None:
        return "unknown"
    names = set(members)
    if "xl/workbook.bin" in names:
        return "xlsb"
    if "xl/workbook.xml" in names:
        return "xlsx"
    return "unknown"


@F.pandas_udf(T.StringType())
def _zip_format(content: pd.Series) -> pd.Series:
    return content.map(_format_of)


def file_format(content: str = "content") -> F.Column:
    """'ole2' for the compound-document signature, else 'xlsb' / 'xlsx' for a
    readable ZIP with the workbook member, else 'unknown'. Only non-OLE2 files
    reach the Python ZIP check."""
    c = F.col(content)
    ole2 = F.hex(F.substring(c, 1, 8)) == F.lit(OLE2_MAGIC)
    return F.when(ole2, F.lit("ole2")).otherwise(_zip_format(F.when(~ole2, c)))


def landing_manifest(files: DataFrame) -> DataFrame:
    """One row per landed file: format by content (the extension is ignored),
    length, and whether the sheet reader accepts it (xlsx only)."""
    fmt = file_format()
    return files.select("file_path", fmt.alias("format"), "length").withColumn(
        "readable", F.col("format") == F.lit("xlsx")
    )


# ---------------------------------------------------------------- xlsx reading

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node: ET.Element) -> str:
    """Text of a string item: its own or that of its formatted runs, without phonetic hints."""
    parts = [*node.findall(f"{_NS_MAIN}t"), *node.findall(f"{_NS_MAIN}r/{_NS_MAIN}t")]
    return "".join(t.text or "" for t in parts)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_NS_MAIN}si")]


def _sheet_targets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive member) of every sheet; without a relationships part
    the sheets map by position to ``xl/worksheets/sheet<n>.xml``."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    names = set(z.namelist())
    target = {}
    if "xl/_rels/workbook.xml.rels" in names:
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_NS_PKG_REL}Relationship")}
    out = []
    for i, s in enumerate(wb.iter(f"{_NS_MAIN}sheet"), start=1):
        t = (target.get(s.get(f"{_NS_REL}id")) or f"worksheets/sheet{i}.xml").lstrip("/")
        member = t if t.startswith("xl/") else "xl/" + t
        out.append((s.get("name"), member))
    return out


def _cell_text(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        item = c.find(f"{_NS_MAIN}is")
        return None if item is None else _text(item)
    v = c.find(f"{_NS_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        i = int(v.text) if v.text.isdigit() else -1
        return shared[i] if 0 <= i < len(shared) else None
    return v.text


def _sheet_rows(source, shared: list[str]):
    """Yield (position, cells) of every row that holds a value; cells end at the row's last value."""
    number, sheet = 0, None
    for event, row in ET.iterparse(source, events=("start", "end")):
        if row.tag == f"{_NS_MAIN}sheetData":
            sheet = row
        if event == "start" or row.tag != f"{_NS_MAIN}row":
            continue
        number = int(row.get("r")) if (row.get("r") or "").isdigit() else number + 1
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.iter(f"{_NS_MAIN}c")):
            m = _CELL_REF.match(c.get("r") or "")
            cells[_column_index(m.group(1)) if m else i] = _cell_text(c, shared)
        width = max((i + 1 for i, text in cells.items() if text is not None), default=0)
        if width:
            yield number, [cells.get(i) for i in range(width)]
        # Rows that have been read leave memory.
        (row if sheet is None else sheet).clear()


_UNREADABLE = (expat.ExpatError, zipfile.BadZipFile, zlib.error, KeyError, ET.ParseError, NotImplementedError, RuntimeError, ValueError, OSError, EOFError)


def workbook_rows(data: bytes | None, top: int = ROWS_PER_SHEET):
    """Yield (sheet_name, row_number, cells, problem, sheet_number) for every row with a
    value, down to row ``top`` of each sheet.

    Cell text is kept verbatim (numbers as written, formulas as their stored result). A
    file or sheet that can't be read gives one row with its ``problem`` and no cells;
    the file's other sheets are read all the same. A sheet is checked to its end first,
    and its rows then leave one by one, so that memory doesn't follow its size.
    """
    if _format_of(data) != "xlsx":
        yield None, None, None, "no readable xlsx workbook", None
        return
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        try:
            shared, targets = _shared_strings(z), _sheet_targets(z)
        except _UNREADABLE as exc:
            yield None, None, None, f"unreadable workbook: {exc}", None
            return
        for place, (name, member) in enumerate(targets, start=1):
            try:
                with z.open(member) as source:
                    expat.ParserCreate().ParseFile(source)
            except _UNREADABLE as exc:
                yield name, None, None, f"unreadable sheet: {exc}", place
                continue
            with z.open(member) as source:
                for number, cells in takewhile(lambda row: row[0] <= top, _sheet_rows(source, shared)):
                    yield name, number, cells, None, place


def read_workbooks(files: DataFrame, rows_per_batch: int = 10_000, top: int = ROWS_PER_SHEET) -> DataFrame:
    """Every sheet row of every xlsx file, as (file_path, sheet_name, row_number, cells,
    problem, sheet_number), with a row for each file or sheet that can't be read. Content
    decides what is a workbook. ``top`` limits the rows of each sheet, for readers of headers.
    Each file is sent to Python once; rows return in batches.
    Files are dealt to all shuffle partitions first, since a table of them can be one split."""
    schema = T.StructType([*SHEET_ROW_SCHEMA.fields, T.StructField("problem", T.StringType()), T.StructField("sheet_number", T.IntegerType())])

    def read(batches):
        for pdf in batches:
            for path, data in zip(pdf["file_path"], pdf["content"]):
                rows = ((path, *row) for row in workbook_rows(data, top))
                while chunk := list(islice(rows, rows_per_batch)):
                    frame = pd.DataFrame(chunk, columns=schema.fieldNames())
                    yield frame.astype({"row_number": "Int32", "sheet_number": "Int32"})

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file_path", "content").repartition(parts, "file_path").mapInPandas(read, schema)


def workbook_scan(files: DataFrame) -> DataFrame:
    """The rows of ``read_workbooks`` without its problems."""
    return read_workbooks(files).where("problem is null").drop("problem", "sheet_number")
