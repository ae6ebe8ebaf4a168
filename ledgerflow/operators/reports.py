"""Outputs of the close derived from the classification: the upload table, the
review queue, the audit, the package comparison, the exception reports and the
reconciliation metrics. All are grouped aggregations that Spark combines
partially before shuffling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.config import CloseConfig
from ledgerflow.functions.codes import cv_matrix, erp_index, gc_matrix, numeric_code
from ledgerflow.functions.formats import format_date
from ledgerflow.functions.text import supplier_memo
from ledgerflow.operators.cascade import Classification
from ledgerflow.operators.relational import first_row_per_key, join_null_safe, occurrence_number

MONEY = T.DecimalType(18, 2)


def money_sum(c: str | Column = "amount") -> Column:
    """Sum of amounts with nulls ignored and an all-null sum of 0, as decimal(18,2)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


# ---------------------------------------------------------------- upload table


def with_occurrence(classified: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Adds ``occurrence``: 0..n-1 per (period, entry_id), lower route rank first,
    then row_no, then destination (nulls first); null entry ids get null."""
    group = ["period", *cfg.scope_columns, "entry_id"]
    return occurrence_number(
        classified, group, "route_rank", "row_no", tie_break="destination_account",
        null_gives_null=("entry_id",),
    )


CONSOLIDATED_COLUMNS = [
    "erp_index", "datetime_out", "shareholder_group", "gc_matrix", "cost_center", "destination_account",
    "amount", "currency", "cv_matrix", "class_name", "memo", "invoice_number", "supplier", "account",
    "account_name",
]


# Ledger columns of the upload table that the cascade itself does not read.
UPLOADED_COLUMNS = ("account_group", "cost_center", "class_code", "memo", "supplier", "account_name")


def consolidated_ledger(classified: DataFrame, cfg: CloseConfig, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 15-column upload table, one row per classified row; the route is not
    output. ``keep`` names extra columns to carry (such as period)."""
    x = with_occurrence(classified, cfg)
    return x.select(
        erp_index("entry_id", "occurrence").alias("erp_index"),
        format_date("period").alias("datetime_out"),
        "shareholder_group",
        gc_matrix("account_group", cfg.null_text).alias("gc_matrix"),
        "cost_center",
        "destination_account",
        "amount",
        F.lit(cfg.currency).alias("currency"),
        cv_matrix("class_code", "class_name", cfg.null_text).alias("cv_matrix"),
        "class_name",
        "memo",
        F.lit(cfg.invoice_number).alias("invoice_number"),
        "supplier",
        "account",
        "account_name",
        *keep,
    )


# ---------------------------------------------------------------- review queue


REVIEW_QUEUE_COLUMNS = [
    "period", "entry_id", "shareholder_group", "account_group", "account", "amount", "cost_center",
    "class_code", "treatment", "supplier_memo",
]


def review_queue(review: DataFrame) -> DataFrame:
    """Review rows before predictions, in the scorer input layout, repeats kept."""
    return review.select(
        "period",
        F.col("entry_id").cast(T.StringType()).alias("entry_id"),
        "shareholder_group",
        "account_group",
        "account",
        "amount",
        "cost_center",
        "class_code",
        "treatment",
        supplier_memo("supplier", "memo").alias("supplier_memo"),
    )


SCORER_NAMES = {"entry_id": "unique_key", "account": "account_code", "cost_center": "cost_center_code"}


def scorer_input(queue: DataFrame) -> DataFrame:
    """The review queue with the scorer's names for id, account and cost center."""
    return queue.withColumnsRenamed({k: v for k, v in SCORER_NAMES.items() if k in queue.columns})


# ---------------------------------------------------------------- audit and packages


def audit_by_route(classified: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Per (period, route): count of non-null entry ids and the amount."""
    keys = ["period", *cfg.scope_columns, "route"]
    out = classified.groupBy(*keys).agg(
        F.count("entry_id").alias("rows"), money_sum().alias("amount")
    )
    return out.orderBy("route", *keys[:-1])


def chart_first_package(chart: DataFrame) -> DataFrame:
    """First chart row per account by sheet order (its package may be null)."""
    return first_row_per_key(chart, "account", "row_no", ["package"])


def package_before_after(classified: DataFrame, chart: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Per (period, package): the amount by origin package and by destination package.

    The destination package comes from the first chart row of the destination
    account; no match or a null package is ``cfg.no_package``. Both sides sum
    the same rows, so their totals agree.
    """
    first = chart_first_package(chart).select(
        F.col("account").alias("_dest_account"), F.col("package").alias("_dest_package")
    )
    x = classified.join(first, F.col("destination_account") == F.col("_dest_account"), "left")
    none = F.lit(cfg.no_package)
    keys = ["period", *cfg.scope_columns]
    # Each row counts once before (under its origin package) and once after
    # (under its destination's package): one aggregation gives both columns, and
    # a package seen on one side only gets 0 on the other.
    sides = F.array(
        F.struct(F.lit(True).alias("before"), F.coalesce(F.col("package"), none).alias("package")),
        F.struct(F.lit(False).alias("before"), F.coalesce(F.col("_dest_package"), none).alias("package")),
    )
    pairs = x.select(*keys, "amount", F.explode(sides).alias("_side"))
    out = pairs.groupBy(*keys, F.col("_side.package").alias("package")).agg(
        money_sum(F.when(F.col("_side.before"), F.col("amount"))).alias("amount_before"),
        money_sum(F.when(~F.col("_side.before"), F.col("amount"))).alias("amount_after"),
    )
    return out.orderBy(*keys, "package")


# ---------------------------------------------------------------- exceptions


def _first_named(name_col: str) -> Column:
    return F.min_by(F.col(name_col), F.when(F.col(name_col).isNotNull(), F.col("row_no")))


def unregistered_accounts(not_in_chart: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Per (period, account) of lines with no chart account: the name of the first
    line that has one and the total amount, largest first."""
    keys = ["period", *cfg.scope_columns]
    out = not_in_chart.groupBy(*keys, F.col("account").alias("code")).agg(
        _first_named("account_name").alias("description"), money_sum().alias("amount")
    )
    return out.orderBy(F.desc("amount"), F.asc_nulls_first("code"), *keys)


def unregistered_cost_centers(ledger: DataFrame, registry_codes: DataFrame | None,
                              cfg: CloseConfig) -> DataFrame:
    """Per (period, raw cost center) of ledger lines whose numeric code is not in
    the registry; null or non-numeric codes are unregistered. Uses the raw ledger,
    excluded classes included. An absent registry gives an empty report."""
    keys = ["period", *cfg.scope_columns]
    schema_cols = [*keys, "code", "description", "amount"]
    if registry_codes is None:
        empty = ledger.limit(0).select(
            *keys, F.col("cost_center").alias("code"), F.col("cost_center_name").alias("description"),
            F.col("amount"),
        )
        return empty.select(*schema_cols)
    codes = registry_codes.select(F.col("code").alias("_reg_code"))
    lines = ledger.withColumn("_line_code", numeric_code("cost_center"))
    unreg = lines.join(codes, F.col("_line_code") == F.col("_reg_code"), "left_anti")
    out = unreg.groupBy(*keys, F.col("cost_center").alias("code")).agg(
        _first_named("cost_center_name").alias("description"), money_sum().alias("amount")
    )
    return out.orderBy(F.desc("amount"), F.asc_nulls_first("code"), *keys)


# ---------------------------------------------------------------- reconciliation


def _count_by_period(df: DataFrame, stage: str, cfg: CloseConfig) -> DataFrame:
    keys = ["period", *cfg.scope_columns]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).select(
        *keys, F.lit(stage).alias("stage"), "rows", F.lit(len(df.columns)).alias("columns")
    )


def stage_metrics(c: Classification, consolidated_columns: int = len(CONSOLIDATED_COLUMNS)) -> DataFrame:
    """Row count (and column count) of each cascade intermediate per period.

    Counts that share an input are taken in one aggregation with ``count_if``,
    so the ledger and the chart-joined lines are each scanned once here.
    """
    cfg = c.cfg
    keys = ["period", *cfg.scope_columns]
    excluded = F.coalesce(F.col("class_name").isin(list(cfg.excluded_classes)), F.lit(False))
    ledger_counts = c.ledger.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ledger"), F.count_if(~excluded).alias("after_exclusion")
    )
    width = len(c.after_exclusion.columns)

    def stages(counts: DataFrame, names: list[str], columns: int) -> DataFrame:
        # One output row per stage from one aggregate row; a select per stage
        # would let Spark prune each copy differently and scan the input twice.
        long = counts.unpivot(keys, names, "stage", "rows")
        return long.select(*keys, "stage", "rows", F.lit(columns).alias("columns"))

    parts = [stages(ledger_counts, ["ledger", "after_exclusion"], width)]
    coll = F.coalesce(F.col("shareholder_group").contains(cfg.collection_marker), F.lit(False))
    base_counts = c.after_chart.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("after_chart"), F.count_if(coll).alias("collections")
    )
    parts.append(stages(base_counts, ["after_chart", "collections"], len(c.after_chart.columns)))
    parts.append(_count_by_period(c.cascade_input, "cascade_input", cfg))
    cw = len(c.classified.columns)
    routes = c.classified.groupBy(*keys, "route_rank", "route").agg(F.count(F.lit(1)).alias("rows"))
    parts.append(routes.where(F.col("route_rank") == cfg.collection.rank).select(
        *keys, F.lit("collection_routed").alias("stage"), "rows", F.lit(cw).alias("columns")))
    parts.append(routes.select(*keys, F.col("route").alias("stage"), "rows", F.lit(cw).alias("columns")))
    total = routes.groupBy(*keys).agg(F.sum("rows").cast(T.LongType()).alias("rows"))
    parts.append(total.select(*keys, F.lit("consolidated").alias("stage"), "rows",
                              F.lit(consolidated_columns).alias("columns")))
    out = reduce(lambda x, y: x.unionByName(y), parts)
    return out.select(*keys, "stage", F.col("rows").cast(T.LongType()).alias("rows"),
                      F.col("columns").cast(T.IntegerType()).alias("columns"))


DROP_STEPS = (
    "excluded_class", "account_not_in_chart", "no_group_override", "collections_merged",
    "predicted", "not_predicted", "orphan_predictions",
)


def _distinct_lines(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ledger line (row_no) of a possibly fanned-out intermediate."""
    return df.groupBy(*keys, "row_no").agg(F.first("amount").alias("amount"))


def dropped_row_summary(c: Classification, predictions: DataFrame | None, ledger: DataFrame) -> DataFrame:
    """Lines and money lost or multiplied at each step, per period.

    rows counts ledger lines (distinct row_no), for the collection merge those that
    vanish into an identical line, and prediction rows for orphans.
    """
    cfg = c.cfg
    keys = ["period", *cfg.scope_columns]
    null_keys = F.lit(None).cast(T.LongType())

    def summarise(df: DataFrame, step: str, distinct_col: str | None = None) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("rows"), money_sum().alias("amount")]
        aggs.append(F.count_distinct(distinct_col).alias("distinct_keys") if distinct_col else null_keys.alias(
            "distinct_keys"))
        return df.groupBy(*keys).agg(*aggs).select(*keys, F.lit(step).alias("step"), "rows", "amount",
                                                  "distinct_keys")

    parts = [
        summarise(c.excluded, "excluded_class"),
        summarise(c.not_in_chart, "account_not_in_chart", "account"),
    ]
    lost_lines = _distinct_lines(c.lost_collections, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), money_sum().alias("amount")
    )
    lost_groups = c.lost_collections.groupBy(*keys).agg(F.count_distinct("cost_group").alias("distinct_keys"))
    lost_sum = join_null_safe(lost_lines, lost_groups, keys)
    parts.append(lost_sum.select(*keys, F.lit("no_group_override").alias("step"), "rows", "amount",
                                 "distinct_keys"))
    before = _distinct_lines(c.overridden, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n0"), F.sum("amount").alias("_a0")
    )
    after = _distinct_lines(c.collection_routed, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n1"), F.sum("amount").alias("_a1")
    )
    merged = join_null_safe(before, after, keys).select(
        *keys, F.lit("collections_merged").alias("step"),
        (F.col("_n0") - F.coalesce(F.col("_n1"), F.lit(0))).alias("rows"),
        (F.coalesce("_a0", F.lit(0)) - F.coalesce("_a1", F.lit(0))).cast(MONEY).alias("amount"),
        null_keys.alias("distinct_keys"),
    )
    parts.append(merged)
    if predictions is not None:
        pk = predictions.select(F.col("entry_id").alias("_pe")).distinct()
        review_lines = _distinct_lines(c.review.select(*keys, "row_no", "entry_id", "amount"), keys + ["entry_id"])
        hit = review_lines.join(pk, F.col("entry_id") == F.col("_pe"), "left").withColumn(
            "_hit", F.col("_pe").isNotNull()
        )
        pred = hit.groupBy(*keys).agg(
            F.count_if(F.col("_hit")).alias("p_rows"),
            F.coalesce(F.sum(F.when(F.col("_hit"), F.col("amount"))), F.lit(0)).cast(MONEY).alias("p_amt"),
            F.count_if(~F.col("_hit")).alias("n_rows"),
            F.coalesce(F.sum(F.when(~F.col("_hit"), F.col("amount"))), F.lit(0)).cast(MONEY).alias("n_amt"),
        )
        parts.append(pred.select(*keys, F.lit("predicted").alias("step"), F.col("p_rows").alias("rows"),
                                 F.col("p_amt").alias("amount"), null_keys.alias("distinct_keys")))
        parts.append(pred.select(*keys, F.lit("not_predicted").alias("step"), F.col("n_rows").alias("rows"),
                                 F.col("n_amt").alias("amount"), null_keys.alias("distinct_keys")))
        ids = ledger.select(F.col("entry_id").alias("_le")).where(F.col("_le").isNotNull()).distinct()
        orphans = predictions.join(ids, F.col("entry_id") == F.col("_le"), "left_anti")
        orphan_row = orphans.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(None).cast(T.DateType()).alias("period"),
            *[F.lit(None).cast(T.StringType()).alias(k) for k in cfg.scope_columns],
            F.lit("orphan_predictions").alias("step"), "rows", F.lit(0).cast(MONEY).alias("amount"),
            null_keys.alias("distinct_keys"),
        )
        parts.append(orphan_row)
    out = reduce(lambda x, y: x.unionByName(y), parts)
    return out.select(*keys, "step", F.col("rows").cast(T.LongType()).alias("rows"), "amount",
                      F.col("distinct_keys").cast(T.LongType()).alias("distinct_keys"))
