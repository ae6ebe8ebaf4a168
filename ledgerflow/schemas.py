"""Declared schemas of the input tables and helpers to conform frames to them.

Account codes are 25-digit text and must never pass through a number, so every
code column is declared as a string; money is a fixed decimal.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

S = T.StringType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEDGER = _struct(
    ("row_no", T.LongType()),
    ("entry_id", T.LongType()),
    ("period", T.DateType()),
    ("entry_date", T.DateType()),
    ("shareholder_group", S),
    ("account_group", S),
    ("account", S),
    ("account_name", S),
    ("amount", MONEY),
    ("memo", S),
    ("supplier", S),
    ("cost_center", S),
    ("cost_center_name", S),
    ("class_code", S),
    ("class_name", S),
    ("original_chart", S),
    ("gaap_account", S),
    ("legal_entity", S),
    ("division", S),
    ("area", S),
    ("manual_adjustment", S),
    ("posted_by", S),
    ("classification", S),
    ("document", S),
    ("loaded_at", T.TimestampNTZType()),
)

# Every ledger column but the delivery position: two lines equal in all of these
# are the same line delivered twice.
LEDGER_VALUE_COLUMNS = tuple(f.name for f in LEDGER.fields if f.name != "row_no")

CHART = _struct(
    ("account", S),
    ("management_account", S),
    ("package", S),
    ("account_description", S),
    ("nature", S),
    ("level_1", S),
    ("level_2", S),
    ("row_no", T.LongType()),
)

COST_MAP = _struct(
    ("memo", S),
    ("supplier", S),
    ("finalization", S),
    ("cost_group", S),
    ("base_date", T.DateType()),
)

GROUP_OVERRIDES = _struct(
    ("cost_group", S),
    ("destination_account", S),
    ("management_account", S),
)

CLASS_ACCOUNTS = _struct(
    ("class_name", S),
    ("account", S),
    ("management_account", S),
)

CLASS_POLICY = _struct(
    ("class_name", S),
    ("treatment", S),
    ("default_account", S),
)

COST_CENTERS = _struct(
    ("cost_center", S),
    ("cost_center_name", S),
    ("legal_entity", S),
    ("active", T.BooleanType()),
)

PREDICTIONS = _struct(
    ("entry_id", T.LongType()),
    ("adjusted_account", S),
    ("confidence", T.DoubleType()),
)

SHEET_ROWS = _struct(
    ("file_path", S),
    ("sheet_name", S),
    ("row_number", T.IntegerType()),
    ("cells", T.ArrayType(S, True)),
)

LANDING_FILES = _struct(
    ("file_path", S),
    ("content", T.BinaryType()),
    ("modified_at", T.TimestampNTZType()),
    ("length", T.LongType()),
)

# The audit table as written by the close (partition column last).
AUDIT = _struct(
    ("route", S),
    ("rows", T.LongType()),
    ("amount", MONEY),
    ("period", T.DateType()),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "ledger_entries": LEDGER,
    "account_chart": CHART,
    "cost_mappings": COST_MAP,
    "group_overrides": GROUP_OVERRIDES,
    "class_account_rules": CLASS_ACCOUNTS,
    "class_policies": CLASS_POLICY,
    "cost_center_registry": COST_CENTERS,
    "predicted_accounts": PREDICTIONS,
    "rule_sheet_rows": SHEET_ROWS,
    "landing_files": LANDING_FILES,
}


class MissingColumnError(ValueError):
    """A required column is absent from an input table."""


def require_columns(df: DataFrame, columns: list[str] | tuple[str, ...], table: str) -> None:
    """Fail with a message naming the first missing required column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"table {table!r} lacks required column(s): {', '.join(missing)}")


def select_present(df: DataFrame, columns: list[str] | tuple[str, ...], table: str) -> DataFrame:
    """Ordered projection that skips absent columns with a warning, as the upload
    layouts are applied leniently. Runs no Spark job."""
    present = [c for c in columns if c in df.columns]
    absent = [c for c in columns if c not in df.columns]
    if absent:
        log.warning("%s: columns not present and skipped: %s", table, ", ".join(absent))
    return df.select(*present)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order a frame to a declared schema; absent columns become typed nulls.

    Numeric NaN is turned into null so that one missing value exists downstream;
    text that does not parse as the declared type becomes null.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
            src_type = df.schema[f.name].dataType
            if isinstance(src_type, (T.DoubleType, T.FloatType)):
                c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
            if isinstance(src_type, T.StringType) and not isinstance(f.dataType, T.StringType):
                c = c.try_cast(f.dataType)
            elif src_type != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
