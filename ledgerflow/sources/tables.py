"""Readers of the ledger and rule tables with declared schemas.

Each reader returns a lazy DataFrame; nothing is read until an action runs, so
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.functions.codes import canonical_key, truncated_code

log = logging.getLogger(__name__)


def table_path(root: str, name: str) -> str:
    """Location of a named table under a root folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Read one table with a declared schema.

    Typed formats take the schema directly, so nothing is inferred. Delimited
    text is read by header name with every column as text (codes keep their
    leading zeros and spaces) and then conformed to the schema by name.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is None:
        return reader.load(path)
    if fmt == "csv":
        raw = reader.option("header", options.get("header", "true")).option("inferSchema", "false").load(path)
        return schemas.conform(raw, schema)
    return reader.schema(schema).load(path)


def ledger_scan(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The ledger with its declared schema: codes stay text, amount decimal(18,2), nulls kept.

    ``row_no`` carries delivery order and is the only order the data has.
    """
    return read_table(spark, path, schemas.LEDGER, fmt, **options)


def chart_scan(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The chart of accounts: account -> management account and package, with sheet order."""
    df = read_table(spark, path, schemas.CHART, fmt, **options)
    return df.select("row_no", "account", "management_account", "package")


def cost_map_scan_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The collection cost map, every row; its base date is informational and never filters."""
    return read_table(spark, path, schemas.COST_MAP, fmt, **options)


def group_overrides_scan(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Cost group -> destination account overrides (the management account is not used)."""
    df = read_table(spark, path, schemas.GROUP_OVERRIDES, fmt, **options)
    return df.select("cost_group", "destination_account")


def class_accounts_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Accounts allowed for each value class, with their management accounts."""
    return read_table(spark, path, schemas.CLASS_ACCOUNTS, fmt, **options)


def class_policy_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Per value class: treatment and default account."""
    return read_table(spark, path, schemas.CLASS_POLICY, fmt, **options)


def predictions_scan(df: DataFrame) -> DataFrame:
    """Supplied predictions as (entry id text, adjusted account); fails naming a missing column."""
    schemas.require_columns(df, ("entry_id", "adjusted_account"), "predictions")
    eid_type = df.schema["entry_id"].dataType
    return df.select(
        canonical_key(F.col("entry_id"), eid_type).alias("entry_id"),
        F.col("adjusted_account").cast(T.StringType()).alias("adjusted_account"),
    )


def registry_codes(spark: SparkSession, path: str | None, fmt: str = "parquet",
                   code_column: str = "cost_center", **options: str) -> DataFrame | None:
    """The optional cost-center registry as distinct integer codes; None, with a
    warning, if it is absent, unreadable or lacks its code column.

    Codes are parsed leniently and truncated toward zero ('12345.0' and '012345'
    give 12345); unparsable values give no row.
    """
    if path is None:
        log.warning("cost-center registry not given; its exception report will be empty")
        return None
    try:
        df = spark.read.format(fmt).options(**options).load(path)
    except Exception as exc:
        log.warning("cost-center registry unreadable (%s); its exception report will be empty", exc)
        return None
    if code_column not in df.columns:
        log.warning("cost-center registry lacks column %r; its exception report will be empty", code_column)
        return None
    codes = df.select(truncated_code(F.col(code_column)).alias("code")).where(F.col("code").isNotNull())
    return codes.distinct()


def optional_registry_scan(spark: SparkSession, path: str | None, fmt: str = "parquet",
                           code_column: str = "cost_center", **options: str) -> DataFrame:
    """The codes of ``registry_codes``; an empty table if there is no registry."""
    codes = registry_codes(spark, path, fmt, code_column, **options)
    if codes is None:
        return spark.createDataFrame([], T.StructType([T.StructField("code", T.LongType(), True)]))
    return codes


@dataclass
class LedgerTables:
    """The inputs of one close, as lazy DataFrames."""

    ledger: DataFrame
    chart: DataFrame
    cost_map: DataFrame
    group_overrides: DataFrame
    class_accounts: DataFrame
    class_policy: DataFrame
    predictions: DataFrame | None = None
    cost_centers: DataFrame | None = None


def load_tables(spark: SparkSession, root: str, with_predictions: bool = True,
                with_registry: bool = True) -> LedgerTables:
    """Load the standard table set stored as ``<root>/<name>.parquet``.

    Without a readable cost-center registry ``cost_centers`` is None.
    """
    def p(name: str) -> str:
        return table_path(root, name)

    preds = None
    if with_predictions:
        preds = read_table(spark, p("predicted_accounts"), schemas.PREDICTIONS)
    registry = None
    if with_registry:
        registry = registry_codes(spark, p("cost_center_registry"))
    return LedgerTables(
        ledger=ledger_scan(spark, p("ledger_entries")),
        chart=chart_scan(spark, p("account_chart")),
        cost_map=cost_map_scan_table(spark, p("cost_mappings")),
        group_overrides=group_overrides_scan(spark, p("group_overrides")),
        class_accounts=class_accounts_table(spark, p("class_account_rules")),
        class_policy=class_policy_table(spark, p("class_policies")),
        predictions=preds,
        cost_centers=registry,
    )
