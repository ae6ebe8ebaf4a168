"""Column functions applied to whole ledger (or prediction) tables, one output
row per input row, so each function can be checked over real data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import functions as fx
from ledgerflow.schemas import LEDGER, PREDICTIONS
from ledgerflow.sources.tables import read_table, table_path


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "ledger_entries"), LEDGER)


def fold_text(spark: SparkSession, root: str) -> DataFrame:
    """Supplier folded for matching: NFKD, combining marks removed, lower case."""
    df = _ledger(spark, root)
    return df.select("row_no", F.col("supplier").alias("input"), fx.fold_text("supplier").alias("output"))


def strip_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Memo with every Unicode white-space character removed."""
    df = _ledger(spark, root)
    return df.select("row_no", F.col("memo").alias("input"), fx.strip_whitespace("memo").alias("output"))


def text_after_first(spark: SparkSession, root: str) -> DataFrame:
    """Memo text after its first dash."""
    df = _ledger(spark, root)
    return df.select("row_no", F.col("memo").alias("input"), fx.text_after_first("memo", "-").alias("output"))


def blank_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """Supplier with the '0' sentinel turned into ''."""
    df = _ledger(spark, root)
    return df.select("row_no", F.col("supplier").alias("input"), fx.blank_sentinel("supplier").alias("output"))


def supplier_memo(spark: SparkSession, root: str) -> DataFrame:
    """The supplier_memo text feature of every line."""
    df = _ledger(spark, root)
    return df.select(
        "row_no", F.col("supplier").alias("input"), fx.supplier_memo("supplier", "memo").alias("output")
    )


def numeric_code(spark: SparkSession, root: str) -> DataFrame:
    """Cost center parsed leniently to an integer code."""
    df = _ledger(spark, root)
    return df.select(
        "row_no", F.col("cost_center").alias("input"), fx.numeric_code("cost_center").alias("output")
    )


def format_period(spark: SparkSession, root: str) -> DataFrame:
    """Period rendered as dd/MM/yyyy from its ISO text."""
    df = _ledger(spark, root)
    iso = F.date_format("period", "yyyy-MM-dd")
    return df.select("row_no", iso.alias("input"), fx.format_period(iso).alias("output"))


def format_money_br(spark: SparkSession, root: str) -> DataFrame:
    """Amount as Brazilian money text."""
    df = _ledger(spark, root)
    return df.select("row_no", "amount", fx.format_money_br("amount").alias("output"))


def canonical_key(spark: SparkSession, root: str) -> DataFrame:
    """Prediction entry ids read as double, rendered as canonical key text."""
    df = read_table(spark, table_path(root, "predicted_accounts"), PREDICTIONS)
    as_double = F.col("entry_id").cast(T.DoubleType())
    return df.select("entry_id", fx.canonical_key(as_double, T.DoubleType()).alias("output"))


def matrix_keys(spark: SparkSession, root: str) -> DataFrame:
    """Class and account-group matrix keys of every line."""
    df = _ledger(spark, root)
    return df.select(
        "row_no",
        fx.cv_matrix("class_code", "class_name").alias("cv_matrix"),
        fx.gc_matrix("account_group").alias("gc_matrix"),
    )
