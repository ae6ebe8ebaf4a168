"""A 14-line hand-made ledger with tiny rule tables that reach every cascade tier.

All rows are made up for the tests. Amounts are powers of two, so a wrong total
points at the row that caused it. The consulting account is 'A99'.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerflow import schemas
from ledgerflow.config import CloseConfig
from ledgerflow.sources.tables import LedgerTables

PERIOD = datetime.date(2026, 4, 1)
CONFIG = CloseConfig(consulting_account="A99")

# row_no, entry_id, account, class_name, shareholder_group, supplier, memo, amount, cost_center
LINES = [
    (1, 1, "A1", "Cost Sharing", "Ops", "X", "m", 1, "99"),
    (2, 2, "A9", "C1", "Ops", "X", "m", 2, "10"),
    (3, 3, "A1", "C1", "Cobrança PF", "São João", "NF.1-AÇÃO X - Y", 4, "10"),
    (4, 3, "A1", "C1", "Cobrança PF", "São João", "NF.1-AÇÃO X - Y", 4, "10"),
    (5, 4, "A1", "C1", "Cobrança", "0", "Custas", 8, "10"),
    (6, 5, "A1", "C1", "Cobrança", "X", "NF.2-Perda", 16, "10"),
    (7, 6, "A1", "C1", "Cobrança", "X", "NF.3-Nada", 32, "010"),
    (8, 7, "A2", "C1", "COBRANÇA", "0", "Custas", 64, "10"),
    (9, 8, "A3", "C1", None, "X", "m", 128, "99"),
    (10, 9, "A1", "C2", "Ops", "X", "m", 256, "10"),
    (11, 10, "A1", "C3", "Ops", "X", "m", 512, "10"),
    (12, 11, "A1", "C1 ", "Ops", None, "m", 1024, "abc"),
    (13, 12, "A3", None, "Ops", "X", None, -2048, None),
    (14, 6, "A3", "C4", "Ops", "X", "m", 4096, "10"),
]

# (row_no, route_rank, destination, erp_index) of every classified row. Line 5 meets two
# cost-map rows of different finalization, so it is there twice.
EXPECTED = [
    (3, 1, "A3", "3"),
    (5, 1, "A2", "4"),
    (5, 1, "A2", "4_1"),
    (7, 2, "A1", "6"),
    (8, 3, "A2", "7"),
    (9, 4, "A1", "8"),
    (10, 5, "A99", "9"),
    (11, 6, "A3", "10"),
    (12, 6, "A1", "11"),
    (13, 6, None, "12"),
    (14, 4, "A4", "6_1"),
]


def ledger(spark: SparkSession, lines=LINES):
    names = [f.name for f in schemas.LEDGER.fields]
    rows = []
    for row_no, eid, acct, cls, grp, sup, memo, amt, cc in lines:
        r = dict.fromkeys(names)
        r.update(row_no=row_no, entry_id=eid, period=PERIOD, account=acct, class_name=cls,
                 shareholder_group=grp, supplier=sup, memo=memo, amount=Decimal(amt), cost_center=cc,
                 account_name=f"Conta {acct}", cost_center_name=f"CC {cc}", class_code="100",
                 account_group="G1")
        rows.append(tuple(r[n] for n in names))
    return spark.createDataFrame(rows, schemas.LEDGER)


def tables(spark: SparkSession, with_predictions: bool = True) -> LedgerTables:
    chart = spark.createDataFrame(
        [("A1", "OM1", "P1", 1), ("A2", "OM1", "P1", 2), ("A3", "OM2", "P2", 3), ("A4", "OM3", None, 4)],
        "account string, management_account string, package string, row_no long",
    )
    cost_map = spark.createDataFrame(
        [("acaox-y", "SAO JOAO", "F1", "REMUNERACAO", None), ("custas", None, "F1", "AJUIZAMENTO", None),
         ("custas", None, "F2", "AJUIZAMENTO", None), ("perda", "X", "F1", "OUTRO", None)],
        schemas.COST_MAP,
    )
    overrides = spark.createDataFrame([("REMUNERACAO", "A3"), ("AJUIZAMENTO", "A2")],
                                      "cost_group string, destination_account string")
    class_accounts = spark.createDataFrame([("C1", "A1", "OM1")], schemas.CLASS_ACCOUNTS)
    policy = spark.createDataFrame(
        [("C1", "Arbitrar", "A1"), ("C2", "Consultoria", None), ("C3", "Utilizar Reclassificador", None),
         ("C4", None, "A4")],
        schemas.CLASS_POLICY,
    )
    preds = spark.createDataFrame([(10, "A3", 0.9), (12, None, 0.5), (77, "A1", 0.1)], schemas.PREDICTIONS)
    registry = spark.createDataFrame([(10,)], "code long")
    return LedgerTables(ledger(spark), chart, cost_map, overrides, class_accounts, policy,
                        preds if with_predictions else None, registry)
