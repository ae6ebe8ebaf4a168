"""Checks of delivered workbooks: is a month complete, which rules changed, and does the
delivered ledger agree with the loaded one.

``files`` has file_path, role, period (the month of delivery) and content.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.operators.reports import money_sum
from ledgerflow.schemas import LEDGER_VALUE_COLUMNS
from ledgerflow.session import checkpointed
from ledgerflow.sources.landing import read_workbooks
from ledgerflow.sources.sheets import MAX_HEADER_ROW, RULE_SHEETS, sheet_headers, sheet_table, strip_ws
from ledgerflow.sources.workbooks import CHART_HEADERS, delivered_ledger

# The headers that a close needs: role, sheet (None: the first), marker of the header row
# (None: row 1) and headers.
NEEDED = (
    ("base_fechamento", "Base", None, (
        "Codigo Interno", "Mes", "Grupo Acionista", "Grupo Conta", "Conta Contabil", "Nome da Conta", "Valor do Lancamento",
        "Historico", "Fornecedor", "Classe de Valor", "Nome da Classe de Valor",
    )),
    ("estrutura_contas", "Estrutura de contas", None, tuple(CHART_HEADERS)),
    ("depara_custo", "Planilha1", None, ("HISTORICO_2", "FORNECEDOR", "FINALIZACAO", "GRUPO")),
    ("classe_valor_conta", "Base", RULE_SHEETS["Base"][0], tuple(RULE_SHEETS["Base"][1])),
    ("classe_valor_conta", "Unico CV", RULE_SHEETS["Unico CV"][0], tuple(RULE_SHEETS["Unico CV"][1])),
    ("base_reclassificada", None, None, ("Chave única", "Conta ajustada")),
)
OPTIONAL_ROLE = "base_reclassificada"

# The table of rules that each of these sheets gives.
RULE_TABLES = {
    ("estrutura_contas", "Estrutura de contas"): "account_chart",
    ("depara_custo", "Planilha1"): "cost_mappings",
    ("classe_valor_conta", "Base"): "class_account_rules",
    ("classe_valor_conta", "Unico CV"): "class_policies",
}


def close_readiness(files: DataFrame) -> DataFrame:
    """Per month and role: the number of files, the headers that some file lacks, and whether
    the month can be closed. A file or sheet that can't be read lacks all its headers."""
    roles = files.select("file_path", "role", "period")
    tops = read_workbooks(files, top=MAX_HEADER_ROW).where("problem is null").join(roles, "file_path")
    tops = checkpointed(tops.select("file_path", "role", "sheet_number", "sheet_name", "row_number", "cells"))

    lacking = []
    for role, sheet, marker, headers in NEEDED:
        mine = tops.where(F.col("role") == role)
        if sheet is None:
            sheet, mine = "", mine.where("sheet_number = 1").withColumn("sheet_name", F.lit(""))
        found = sheet_headers(mine, sheet, marker).select("file_path", F.transform("header", strip_ws).alias("header"))
        each = roles.where(F.col("role") == role).join(found, "file_path", "left")
        missing = F.array_except(F.array(*map(F.lit, headers)), F.coalesce("header", F.array().cast("array<string>")))
        lacking.append(each.select("period", "role", "file_path", F.explode_outer(missing).alias("header")))
    # Each month has every role, so that one without files is reported too.
    every = {role: sorted({h for r, *_, headers in NEEDED if r == role for h in headers}) for role, *_ in NEEDED}
    wanted = F.array(*[F.struct(F.lit(role).alias("role"), F.array(*map(F.lit, headers)).alias("every")) for role, headers in every.items()])
    grid = roles.select("period").distinct().select("period", F.inline(wanted))
    each = reduce(DataFrame.unionByName, lacking).unionByName(grid, allowMissingColumns=True)
    found = each.groupBy("period", "role").agg(
        F.count_distinct("file_path").alias("files"), F.collect_set("header").alias("missing"), F.max("every").alias("every")
    )
    out = found.select("period", "role", "files", F.array_sort(F.when(F.col("files") == 0, F.col("every")).otherwise(F.col("missing"))).alias("missing"))
    absent = F.col("files") == 0
    good = F.when(absent, F.col("role") == OPTIONAL_ROLE).otherwise(F.size("missing") == 0)
    return out.withColumn("ready", F.min(good).over(Window.partitionBy("period")))


def rule_change_log(files: DataFrame) -> DataFrame:
    """Rules that a month's workbooks hold more or less often than those of the delivery before.

    Counts of equal rules are compared, never the sheets as such, so order doesn't matter.
    The earliest delivery of a role has none before it and gives no rows.
    """
    files = files.where(F.col("role").isin(*{role for role, _ in RULE_TABLES}))
    roles = files.select("file_path", "role", "period")
    rows = checkpointed(read_workbooks(files).where("problem is null").join(roles, "file_path"))
    counts = []
    for role, sheet, marker, headers in NEEDED:
        if (role, sheet) not in RULE_TABLES:
            continue
        names = {h: f"c{i}" for i, h in enumerate(headers)}
        table = sheet_table(rows.where(F.col("role") == role), sheet, marker, names).join(roles, "file_path")
        rule = F.array(*[F.nullif(F.col(c), F.lit("")) for c in names.values()])
        rules = table.select("role", "period", F.lit(RULE_TABLES[role, sheet]).alias("rule_table"), rule.alias("rule"))
        counts.append(rules.where(F.exists("rule", lambda c: c.isNotNull())))
    counted = reduce(DataFrame.unionByName, counts).groupBy("role", "period", "rule_table", "rule").agg(F.count("*").alias("n"))

    # A row for each month and role; each count is "after" in its own month and "before" in the next.
    order = Window.partitionBy("role").orderBy("period")
    steps = roles.select("role", "period").distinct().withColumns({"older": F.lag("period").over(order), "newer": F.lead("period").over(order)})
    uses = F.array(
        F.struct(F.when(F.col("older").isNotNull(), F.col("period")).alias("period"), F.lit(0).alias("before"), F.lit(1).alias("after")),
        F.struct(F.col("newer").alias("period"), F.lit(1).alias("before"), F.lit(0).alias("after")),
    )
    both = counted.join(steps, ["role", "period"]).select("rule_table", "rule", "n", F.explode(uses).alias("use")).where("use.period is not null")
    both = both.groupBy(F.col("use.period").alias("period"), "rule_table", "rule").agg(
        F.sum(F.col("n") * F.col("use.before")).alias("copies_before"), F.sum(F.col("n") * F.col("use.after")).alias("copies_after")
    )
    return both.where("copies_before != copies_after")


def delivery_reconciliation(files: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(delivered against loaded lines by period and entry, ledger workbooks that can't be read).

    Lines pair if all their values but the load time are equal, null like empty text, each
    with at most one of the other side. Both sides are counted by line and compared by
    count, so copies need no numbering. Only periods with delivered lines are compared.
    """
    files = files.where("role = 'base_fechamento'")
    sheets = checkpointed(read_workbooks(files).withColumn("role", F.lit("base_fechamento")))
    unreadable = sheets.where("problem is not null").select("file_path", "sheet_name", "problem")
    delivered = delivered_ledger(sheets.where("problem is null"))

    values = [c for c in LEDGER_VALUE_COLUMNS if c != "loaded_at"]
    text = F.to_json(F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in values]))
    line = ["period", "entry_id", F.sha2(text, 256).alias("line"), "amount"]
    months = delivered.select(F.col("period").alias("_period")).distinct()
    loaded = ledger.join(months, F.col("period").eqNullSafe(F.col("_period")), "left_semi")
    rows = delivered.select(*line, F.lit(True).alias("new")).unionByName(loaded.select(*line, F.lit(False).alias("new")))
    lines = rows.groupBy("period", "entry_id", "line").agg(
        F.count_if("new").alias("delivered"), F.count_if(~F.col("new")).alias("loaded"),
        money_sum(F.when(F.col("new"), F.col("amount"))).alias("amount_delivered"), money_sum(F.when(~F.col("new"), F.col("amount"))).alias("amount_loaded"),
    )
    entries = lines.groupBy("period", "entry_id").agg(
        F.sum("delivered").alias("delivered"), F.sum("loaded").alias("loaded"), F.sum(F.least("delivered", "loaded")).alias("paired"),
        money_sum("amount_delivered").alias("amount_delivered"), money_sum("amount_loaded").alias("amount_loaded"),
    )
    status = (
        F.when(F.col("loaded") == 0, "not_loaded").when(F.col("delivered") == 0, "not_delivered")
        .when((F.col("paired") == F.col("delivered")) & (F.col("paired") == F.col("loaded")), "equal").otherwise("different")
    )
    return entries.withColumn("status", status), unreadable
