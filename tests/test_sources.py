"""Readers: header markers in landed sheet rows, rule-sheet conforming, file
format triage and the xlsx sheet reader. Workbooks are built in the test."""

from __future__ import annotations

import datetime
import io
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans.workbook_close import UPLOAD_HEADERS, close_workbooks
from ledgerflow.sources import landing, tables


def sheet_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.SHEET_ROWS)


def banner_sheet(path, sheet, marker_row, marker, header, data, banner=("Relatório", None)):
    rows = []
    for n in range(1, marker_row):
        rows.append((path, sheet, n, list(banner)))
    rows.append((path, sheet, marker_row, header))
    for i, d in enumerate(data, start=marker_row + 1):
        rows.append((path, sheet, i, d))
    return rows


def make_xlsx(sheets_cells: dict[str, list[list[object]]], members: dict[str, bytes] | None = None) -> bytes:
    """A minimal workbook archive: shared strings for text, numbers inline."""
    strings: list[str] = []

    def sref(s):
        if s not in strings:
            strings.append(s)
        return strings.index(s)

    sheet_xml = {}
    for idx, (name, rows) in enumerate(sheets_cells.items(), start=1):
        out = []
        for rn, row in enumerate(rows, start=1):
            cells = []
            for cn, v in enumerate(row):
                ref = f"{chr(65 + cn)}{rn}"
                if v is None:
                    continue
                if isinstance(v, str):
                    cells.append(f'<c r="{ref}" t="s"><v>{sref(v)}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            out.append(f'<row r="{rn}">{"".join(cells)}</row>')
        sheet_xml[idx] = (
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f'<sheetData>{"".join(out)}</sheetData></worksheet>'
        )
    wb = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
          + "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>'
                    for i, n in enumerate(sheets_cells, start=1))
          + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="ws"/>'
                      for i in sheet_xml)
            + "</Relationships>")
    sst = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        for i, x in sheet_xml.items():
            z.writestr(f"xl/worksheets/sheet{i}.xml", x)
        for k, v in (members or {}).items():
            z.writestr(k, v)
    return buf.getvalue()


def zip_with(member: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(member, b"x")
    return buf.getvalue()


def files_df(spark, items):
    rows = [(p, c, datetime.datetime(2026, 1, 1), len(c)) for p, c in items]
    return spark.createDataFrame(rows, schemas.LANDING_FILES)


def test_landing_manifest_by_content(spark):
    book = make_xlsx({"Base": [["a"]]})
    items = [
        ("book.xls", book),
        ("binary.xlsx", zip_with("xl/workbook.bin")),
        ("legacy.xlsx", bytes.fromhex("D0CF11E0A1B11AE1") + b"\x00" * 64),
        ("cut.xlsx", book[: len(book) // 2]),
        ("notes.csv", "a;b;c\n1;2;3\n".encode()),
        ("noise.bin", bytes(range(256))),
        ("empty.xlsx", b""),
        ("other.zip", zip_with("docs/readme.txt")),
    ]
    got = {r.file_path: (r.format, r.readable, r.length)
           for r in landing.landing_manifest(files_df(spark, items)).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        "book.xls": "xlsx", "binary.xlsx": "xlsb", "legacy.xlsx": "ole2", "cut.xlsx": "unknown",
        "notes.csv": "unknown", "noise.bin": "unknown", "empty.xlsx": "unknown", "other.zip": "unknown",
    }
    assert [k for k, v in got.items() if v[1]] == ["book.xls"]
    assert got["empty.xlsx"][2] == 0


def test_optional_registry_absent_or_unusable(spark, scratch):
    assert tables.optional_registry_scan(spark, None).count() == 0
    assert tables.optional_registry_scan(spark, f"{scratch}/missing.parquet").count() == 0
    path = f"{scratch}/reg.parquet"
    spark.createDataFrame([("x",)], "other string").write.parquet(path)
    assert tables.optional_registry_scan(spark, path).count() == 0
    path2 = f"{scratch}/reg2.parquet"
    spark.createDataFrame([("12345.0",), ("012345",), ("abc",), (None,), ("7.9",)], "cost_center string") \
        .write.parquet(path2)
    assert sorted(r.code for r in tables.optional_registry_scan(spark, path2).collect()) == [7, 12345]


def test_predictions_scan_requires_columns(spark):
    ok = spark.createDataFrame([(5, "A1"), (None, None)], "entry_id long, adjusted_account string")
    assert [tuple(r) for r in tables.predictions_scan(ok).collect()] == [("5", "A1"), (None, None)]
    with pytest.raises(schemas.MissingColumnError, match="adjusted_account"):
        tables.predictions_scan(ok.drop("adjusted_account"))


def test_ledger_scan_keeps_codes_as_text(spark, scratch):
    code = "0000000000000000000000123"
    path = f"{scratch}/ledger.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("cost_center,row_no,account,amount\n")
        fh.write(f" 0101 ,1,{code},12.5\n")
        fh.write(f"abc,2,{code},not-a-number\n")
    df = tables.ledger_scan(spark, path, fmt="csv", header="true")
    rows = df.orderBy("row_no").select("row_no", "account", "cost_center", "amount", "period").collect()
    assert [tuple(r) for r in rows] == [(1, code, " 0101 ", Decimal("12.50"), None), (2, code, "abc", None, None)]


def test_workbooks_of_one_split_are_read_by_many_tasks(spark):
    files = spark.createDataFrame([(f"{i}.xlsx", b"no workbook") for i in range(40)], "file_path string, content binary").coalesce(1)
    rows = landing.read_workbooks(files).withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 40 and len({r.task for r in rows}) > 4


def test_workbook_scan_tolerates_broken_workbooks(spark):
    no_rels = io.BytesIO()
    with zipfile.ZipFile(no_rels, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                                      '<sheets><sheet name="Base" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml",
                   '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                   '<row r="2"><c r="B2" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>')
    junk = io.BytesIO()
    with zipfile.ZipFile(junk, "w") as z:
        z.writestr("xl/workbook.xml", "<x>not a workbook</y>")
    files = files_df(spark, [("norels.xlsx", no_rels.getvalue()), ("junk.xlsx", junk.getvalue())])
    got = [(r.file_path, r.sheet_name, r.row_number, r.cells) for r in landing.workbook_scan(files).collect()]
    assert got == [("norels.xlsx", "Base", 2, [None, "x"])]


def test_one_bad_sheet_leaves_the_others(spark):
    # The second sheet is cut off on purpose.
    good = make_xlsx({"Base": [["a", None, 1], [None, None], ["b"]], "Cut": [["c"]]})
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as old, zipfile.ZipFile(buf, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name)[: 150 if name.endswith("sheet2.xml") else None])
    files = files_df(spark, [("half.xlsx", buf.getvalue()), ("text.xlsx", b"a;b")])
    rows = landing.read_workbooks(files).collect()
    assert [(r.sheet_name, r.row_number, r.cells) for r in rows if r.problem is None] == [
        ("Base", 1, ["a", None, "1"]), ("Base", 3, ["b"])
    ]
    assert {(r.file_path, r.sheet_name) for r in rows if r.problem} == {("half.xlsx", "Cut"), ("text.xlsx", None)}


def test_close_from_delivered_workbooks(spark, scratch):
    """From the sheets of a month, made up for the test, to the upload table."""
    account, other = "8" * 25, "9" * 25
    ledger = [["Codigo Interno", "Mes", "Conta Contabil", "Valor do Lancamento", "Nome da Classe de Valor", "Classe de Valor"],
              [7, 46113, int(account), 12.5, "Travel", "C1"], [8, 46113, int(account), -3, "Rent", "C2"], [9, 46113, int(other), 1, "Rent", "C2"]]
    books = {
        "base_fechamento": {"Base": ledger},
        "estrutura_contas": {"Estrutura de contas": [["PACOTE", "CONTA CONTÁBIL", "CONTA"], ["P", account, "M"]]},
        "depara_custo": {"Planilha1": [["HISTORICO_2", "FORNECEDOR", "FINALIZACAO", "GRUPO", "DATA_BASE"]]},
        "classe_valor_conta": {
            "Base": [["Report"], [], ["Nome classe de valor", "Cód conta contábil", "Conta OM"], ["Travel", account, "M"]],
            "Unico CV": [["Classe de valor", "Como tratar?", "Código conta contábil"], ["Rent", "Arbitrado", other]],
        },
    }
    april = datetime.date(2026, 4, 1)
    files = spark.createDataFrame([(f"{role}.xlsx", role, april, bytearray(make_xlsx(book))) for role, book in books.items()],
                                  "file_path string, role string, period date, content binary")
    overrides = spark.createDataFrame([], "cost_group string, destination_account string")
    close_workbooks(files, overrides, scratch + "/close")
    upload = spark.read.parquet(scratch + "/close/upload")
    assert upload.columns == list(UPLOAD_HEADERS)
    got = {tuple(r) for r in upload.select("DateTime_Out", "Conta Contabil", "Conta destino", "Valor").collect()}
    assert got == {("01/04/2026", account, account, Decimal("12.50")), ("01/04/2026", account, other, Decimal("-3.00"))}
