"""Checks of delivered workbooks. All workbooks and ledger lines here are made up for the tests."""

from __future__ import annotations

import datetime
from collections import Counter
from decimal import Decimal

from ledgerflow import schemas
from ledgerflow.plans.workbook_close import delivery_reconciliation as reconcile_tables
from ledgerflow.sources import deliveries
from tests.test_sources import make_xlsx

JAN, FEB, MAR = (datetime.date(2026, m, 1) for m in (1, 2, 3))
JAN_SERIAL, FEB_SERIAL = 46023, 46054  # the same days as workbooks write them

LEDGER = ["Codigo Interno", "Mes", "Grupo Acionista", "Grupo Conta", "Conta Contabil", "Nome da Conta", "Valor do Lancamento",
          "Historico", "Fornecedor", "Classe de Valor", "Nome da Classe de Valor"]
CHART = ["PACOTE", " CONTA CONTÁBIL ", "CONTA"]
COST_MAP = ["HISTORICO_2", "FORNECEDOR", "FINALIZACAO", "GRUPO"]
CLASSES = {"Base": [["Report"], ["Nome classe de valor", "Cód conta contábil", "Conta OM"]],
           "Unico CV": [["Classe de valor", "Como tratar?", "Código conta contábil"]]}


def delivered(spark, items):
    rows = [(f"{i}.xlsx", role, period, bytearray(book if isinstance(book, bytes) else make_xlsx(book)))
            for i, (role, period, book) in enumerate(items)]
    return spark.createDataFrame(rows, "file_path string, role string, period date, content binary")


def test_readiness_names_what_is_missing(spark):
    complete = [("base_fechamento", {"Base": [LEDGER]}), ("estrutura_contas", {"Estrutura de contas": [CHART]}),
                ("depara_custo", {"Planilha1": [COST_MAP]}), ("classe_valor_conta", CLASSES)]
    items = [(role, JAN, book) for role, book in complete]
    # February: a second ledger file without two headers, a cost map that is no workbook,
    # one sheet of classes, and predictions on a sheet of any name.
    items += [(role, FEB, book) for role, book in complete[:2]]
    items += [("base_fechamento", FEB, {"Base": [[h for h in LEDGER if h not in ("Mes", "Historico")]]}), ("depara_custo", FEB, b"a;b"),
              ("classe_valor_conta", FEB, {"Base": CLASSES["Base"]}), ("base_reclassificada", FEB, {"Any": [["Conta ajustada", "Chave única"]]})]
    # March: complete but for a header of the predictions. No month: only a chart.
    items += [(role, MAR, book) for role, book in complete] + [("base_reclassificada", MAR, {"Any": [["Chave única"]]}), ("estrutura_contas", None, complete[1][1])]
    rows = deliveries.close_readiness(delivered(spark, items)).collect()
    assert len(rows) == 20
    got = {(r.period, r.role): (r.files, r.missing) for r in rows}
    predictions = ["Chave única", "Conta ajustada"]
    assert {k: v for k, v in got.items() if k[0] == JAN} == {
        **{(JAN, role): (1, []) for role, _ in complete}, (JAN, "base_reclassificada"): (0, predictions)}
    assert {k[1]: v for k, v in got.items() if k[0] == FEB} == {
        "base_fechamento": (2, ["Historico", "Mes"]), "estrutura_contas": (1, []), "depara_custo": (1, sorted(COST_MAP)),
        "classe_valor_conta": (1, sorted(CLASSES["Unico CV"][0])), "base_reclassificada": (1, [])}
    assert got[MAR, "base_reclassificada"] == (1, ["Conta ajustada"])
    assert got[None, "estrutura_contas"] == (1, []) and got[None, "base_fechamento"] == (0, sorted(LEDGER))
    assert {(r.period, r.ready) for r in rows} == {(JAN, True), (FEB, False), (MAR, False), (None, False)}


def test_rule_changes_follow_the_delivery_before(spark):
    def cost_map(*rules):
        return {"Planilha1": [COST_MAP, *map(list, rules)]}

    a, b, c = ("fees", None, "F1", "G"), ("fees ", "X", "F1", "G"), (None, "X", "", "G")
    classes = {**CLASSES, "Unico CV": CLASSES["Unico CV"] + [["Rent", "Arbitrado", 9]]}
    items = [("depara_custo", JAN, cost_map(a, a, b, (None, "", None, None))), ("depara_custo", MAR, cost_map(c, b, a)),
             ("classe_valor_conta", FEB, CLASSES), ("classe_valor_conta", MAR, classes), ("base_fechamento", FEB, {"Base": [LEDGER]})]
    got = [tuple(r) for r in deliveries.rule_change_log(delivered(spark, items)).collect()]
    assert sorted(got, key=str) == sorted([
        (MAR, "cost_mappings", list(a), 2, 1), (MAR, "cost_mappings", [None, "X", None, "G"], 0, 1),
        (MAR, "class_policies", ["Rent", "Arbitrado", "9"], 0, 1)], key=str)


def test_delivered_lines_pair_with_equal_loaded_lines(spark):
    headers = ["Codigo Interno", "Mes", "Valor do Lancamento", "Historico"]
    files = delivered(spark, [
        ("base_fechamento", JAN, {"Base": [headers, [1, JAN_SERIAL, 1.5, "x"], [1, JAN_SERIAL, 1.5, "x"], [2, JAN_SERIAL, 2, None]]}),
        ("base_fechamento", JAN, {"Base": [headers[::-1], ["y", 4, JAN_SERIAL, 3], ["z", None, JAN_SERIAL, None]]}),
        ("base_fechamento", JAN, b"no workbook"),
    ])
    loaded = [(1, JAN, "1.50", "x"), (2, JAN, "2.00", ""), (3, JAN, "4.00", "Y"), (5, JAN, "7.00", "q"), (6, FEB, "1.00", "other month")]
    names = schemas.LEDGER.fieldNames()
    rows = []
    for i, (entry, period, amount, memo) in enumerate(loaded):
        line = dict.fromkeys(names) | {"row_no": i, "entry_id": entry, "period": period, "amount": Decimal(amount), "memo": memo}
        rows.append(tuple(line[n] for n in names))
    entries, unreadable = deliveries.delivery_reconciliation(files, spark.createDataFrame(rows, schemas.LEDGER))
    assert {r.entry_id: tuple(r)[2:] for r in entries.collect()} == {
        1: (2, 1, 1, Decimal("3.00"), Decimal("1.50"), "different"),
        2: (1, 1, 1, Decimal("2.00"), Decimal("2.00"), "equal"),
        3: (1, 1, 0, Decimal("4.00"), Decimal("4.00"), "different"),
        5: (0, 1, 0, Decimal("0.00"), Decimal("7.00"), "not_delivered"),
        None: (1, 0, 0, Decimal("0.00"), Decimal("0.00"), "not_loaded"),
    }
    assert [r.file_path for r in unreadable.collect()] == ["2.xlsx"]


def test_given_workbooks_hold_the_loaded_lines(spark, tables_root):
    rows = reconcile_tables(spark, tables_root).collect()
    assert rows and Counter(r.status for r in rows) == {"equal": len(rows)}
