"""The workbooks of a monthly close, as delivered, read into the tables of a close.

Each workbook has a role. Columns are found by the original headers, wherever they stand
in the sheet. Account codes keep all their digits; dates are stored as day numbers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.session import checkpointed
from ledgerflow.sources.landing import ROWS_PER_SHEET, read_workbooks
from ledgerflow.sources.sheets import RULE_SHEETS, sheet_table
from ledgerflow.sources.tables import LedgerTables

# Original headers of the delivered ledger and the columns that they stand for.
LEDGER_HEADERS = {
    "Codigo Interno": "entry_id",
    "Mes": "period",
    "Data": "entry_date",
    "Grupo Acionista": "shareholder_group",
    "Plano de Contas Original": "original_chart",
    "Grupo Conta": "account_group",
    "Conta Contabil": "account",
    "Conta BRGaap": "gaap_account",
    "Nome da Conta": "account_name",
    "Valor do Lancamento": "amount",
    "Historico": "memo",
    "Fornecedor": "supplier",
    "Veiculo Legal": "legal_entity",
    "Centro de Custo": "cost_center",
    "Nome do Centro de Custo": "cost_center_name",
    "Diretoria": "division",
    "Area": "area",
    "Classe de Valor": "class_code",
    "Nome da Classe de Valor": "class_name",
    "Ajuste Manual": "manual_adjustment",
    "Usuario Lancador": "posted_by",
    "Classificacao": "classification",
    "Cont.Doc": "document",
}
CHART_HEADERS = {"CONTA CONTÁBIL": "account", "CONTA": "management_account", "PACOTE": "package"}
PREDICTION_HEADERS = {"Chave única": "entry_id", "Conta ajustada": "adjusted_account"}

RULE_ROLES = ("estrutura_contas", "depara_custo", "classe_valor_conta")


def _typed(table: DataFrame, schema: T.StructType) -> DataFrame:
    """The table under its declared schema; dates are days since 1899-12-30."""
    dates = [f.name for f in schema.fields if isinstance(f.dataType, T.DateType) and f.name in table.columns]
    days = lambda c: F.date_add(F.lit("1899-12-30").cast("date"), F.col(c).try_cast("double").cast("int"))
    return schemas.conform(table.withColumns({c: days(c) for c in dates}), schema)


def delivered_ledger(rows: DataFrame) -> DataFrame:
    """The ledger lines among sheet rows that carry their ``role``; ``row_no`` follows the
    order of the files and of the rows in them."""
    mine = rows.where(F.col("role") == "base_fechamento")
    lines = sheet_table(mine, "Base", "Codigo Interno", LEDGER_HEADERS)
    # Files of one delivery are few; only their paths are numbered.
    order = mine.agg(F.array_sort(F.collect_set("file_path")).alias("_files"))
    order = order.select(F.posexplode("_files").alias("_file", "file_path"))
    lines = lines.join(order, "file_path").withColumn("row_no", F.col("_file").cast("long") * ROWS_PER_SHEET + F.col("row_number"))
    return _typed(lines, schemas.LEDGER)


def delivered_tables(rows: DataFrame, group_overrides: DataFrame) -> LedgerTables:
    """The tables of one close from the sheet rows of its workbooks, which carry their ``role``.

    Without a workbook of predictions, review lines keep their own account.
    """
    def table(role: str, sheet: str, marker: str, headers: dict[str, str]) -> DataFrame:
        return sheet_table(rows.where(F.col("role") == role), sheet, marker, headers)

    chart = table("estrutura_contas", "Estrutura de contas", "CONTA CONTÁBIL", CHART_HEADERS).withColumn("row_no", F.col("row_number"))
    # The sheet of predictions may have any name.
    named = rows.where(F.col("role") == "base_reclassificada").withColumns(
        {"file_path": F.concat_ws("/", "file_path", "sheet_name"), "sheet_name": F.lit("predictions")}
    )
    return LedgerTables(
        ledger=delivered_ledger(rows),
        chart=_typed(chart, schemas.CHART).select("row_no", "account", "management_account", "package"),
        cost_map=_typed(table("depara_custo", "Planilha1", *RULE_SHEETS["Planilha1"]), schemas.COST_MAP),
        group_overrides=group_overrides,
        class_accounts=_typed(table("classe_valor_conta", "Base", *RULE_SHEETS["Base"]), schemas.CLASS_ACCOUNTS),
        class_policy=_typed(table("classe_valor_conta", "Unico CV", *RULE_SHEETS["Unico CV"]), schemas.CLASS_POLICY),
        predictions=_typed(sheet_table(named, "predictions", "Chave única", PREDICTION_HEADERS), schemas.PREDICTIONS),
    )


def rule_versions(files: DataFrame) -> tuple[list[date], dict[str, DataFrame]]:
    """The months that delivered a whole rule set, and the rules of all months.

    ``files`` has file_path, role, period (the month of delivery) and content. A rule set is
    a cost map and the class rules; each table has its month in ``version``.
    """
    sheets = {"cost_map": ("depara_custo", "Planilha1"), "class_accounts": ("classe_valor_conta", "Base"), "class_policy": ("classe_valor_conta", "Unico CV")}
    wanted = {role for role, _ in sheets.values()}
    files = files.where(F.col("role").isin(*wanted))
    months = files.groupBy("period").agg(F.count_distinct("role").alias("n")).where(F.col("n") == len(wanted))
    roles = files.select("file_path", "role", F.col("period").alias("version"))
    rows = checkpointed(read_workbooks(files).where("problem is null").join(roles, "file_path"))

    def rules(role: str, sheet: str) -> DataFrame:
        marker, columns = RULE_SHEETS[sheet]
        table = sheet_table(rows.where(F.col("role") == role), sheet, marker, columns)
        return table.join(roles, "file_path").select("version", *columns.values())

    return sorted(r.period for r in months.toLocalIterator()), {name: rules(*of) for name, of in sheets.items()}
