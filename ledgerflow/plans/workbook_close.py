"""The monthly close that starts from delivered workbooks and ends in the upload table."""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, CloseConfig
from ledgerflow.operators import cascade as cz
from ledgerflow.operators import reports as rp
from ledgerflow.operators.revisions import revision_impact
from ledgerflow.session import checkpointed, new_run_dir
from ledgerflow.sources import deliveries, landing
from ledgerflow.sources.tables import group_overrides_scan, ledger_scan, load_tables, table_path
from ledgerflow.sources.workbooks import RULE_ROLES, delivered_tables, rule_versions

log = logging.getLogger(__name__)

# Headers of the upload file, in the order of its columns.
UPLOAD_HEADERS = (
    "Índice ERP",
    "DateTime_Out",
    "Grupo Acionista",
    "GC Matrix",
    "Centro de Custo",
    "Conta destino",
    "Valor",
    "Moeda",
    "CV Matrix",
    "Nome da Classe de Valor",
    "Historico",
    "Número NF",
    "Fornecedor",
    "Conta Contabil",
    "Nome da Conta",
)


def close_workbooks(files: DataFrame, group_overrides: DataFrame, out: str, cfg: CloseConfig = DEFAULT_CONFIG) -> None:
    """Close every month for which ledger and rule workbooks were delivered.

    ``files`` has file_path, role, period (the month of delivery) and content. Each month
    is classified under its own rules. Written under ``out``: ``sheets`` (all rows read,
    and what couldn't be read in ``problem``), ``incomplete`` (months that can't be closed,
    and the ``missing`` roles), ``classified`` by month, and ``upload`` with the headers
    that the upload expects.
    """
    spark = files.sparkSession
    # Files are few; their rows are not. So the roles are joined to the rows by path.
    roles = files.select("file_path", "role", F.col("period").alias("month"))
    landing.read_workbooks(files).join(roles, "file_path").write.partitionBy("month", "role").parquet(f"{out}/sheets")
    sheets = spark.read.parquet(f"{out}/sheets")
    wanted = [*RULE_ROLES, "base_fechamento"]
    missing = F.array_except(F.array(*map(F.lit, wanted)), F.collect_set("role")).alias("missing")
    months = checkpointed(roles.groupBy("month").agg(missing))
    months.where(F.size("missing") > 0).write.parquet(f"{out}/incomplete")
    for (month,) in months.where(F.size("missing") == 0).select("month").orderBy("month").toLocalIterator():
        rows = sheets.where((F.col("month") == F.lit(month)) & F.col("problem").isNull())
        tables = delivered_tables(rows, group_overrides)
        cz.classify_tables(tables, cfg).classified.write.parquet(f"{out}/classified/month={month}")
    if months.where(F.size("missing") == 0).isEmpty():
        none = delivered_tables(sheets.limit(0), group_overrides)
        cz.classify_tables(none, cfg).classified.write.parquet(f"{out}/classified")
    upload = rp.consolidated_ledger(spark.read.parquet(f"{out}/classified"), cfg)
    upload.toDF(*UPLOAD_HEADERS).write.parquet(f"{out}/upload")


def close_from_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Close all delivered months; returns lines and money by month and route."""
    out = new_run_dir(spark, "workbook_close")
    overrides = group_overrides_scan(spark, table_path(root, "group_overrides"))
    close_workbooks(spark.read.parquet(table_path(root, "closing_workbooks")), overrides, out)
    return rp.audit_by_route(spark.read.parquet(f"{out}/classified"), DEFAULT_CONFIG).select("period", "route", "rows", "amount")


def rule_revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per month of newly delivered rules, the destination accounts that they give or take lines or money."""
    versions, rules = rule_versions(spark.read.parquet(table_path(root, "closing_workbooks")))
    tables = dataclasses.replace(load_tables(spark, root, with_registry=False), **rules)
    return revision_impact(tables, versions, DEFAULT_CONFIG)


def close_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each month's workbooks are all there, with the headers that the close needs."""
    return deliveries.close_readiness(spark.read.parquet(table_path(root, "closing_workbooks")))


def rule_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Rules that each month's workbooks added, withdrew or repeat more or less often."""
    return deliveries.rule_change_log(spark.read.parquet(table_path(root, "closing_workbooks")))


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Delivered ledger workbooks against the loaded ledger, entry by entry.

    Workbooks that can't be read are written to ``unreadable`` in the run's folder, which
    a warning names.
    """
    files = spark.read.parquet(table_path(root, "closing_workbooks"))
    entries, unreadable = deliveries.delivery_reconciliation(files, ledger_scan(spark, table_path(root, "ledger_entries")))
    report = new_run_dir(spark, "delivery_reconciliation") + "/unreadable"
    unreadable.write.parquet(report)
    if count := spark.read.parquet(report).count():
        log.warning("%d ledger workbooks or sheets can't be read; see %s", count, report)
    return entries
