"""Classification jobs over a table folder: the cascade and each of its steps.

Every function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.config import DEFAULT_CONFIG, CloseConfig
from ledgerflow.functions.codes import erp_index as erp_index_col
from ledgerflow.operators import cascade as cz
from ledgerflow.operators.relational import three_way_join as three_way
from ledgerflow.operators.reports import chart_first_package, with_occurrence
from ledgerflow.session import checkpointed
from ledgerflow.sources.tables import load_tables


def classification(spark: SparkSession, root: str, cfg: CloseConfig = DEFAULT_CONFIG) -> cz.Classification:
    """The cascade over the tables under ``root`` with supplied predictions."""
    return cz.classify_tables(load_tables(spark, root), cfg)


def shared_classification(spark: SparkSession, root: str, cfg: CloseConfig = DEFAULT_CONFIG,
                          columns: tuple[str, ...] | None = None, **kw) -> cz.Classification:
    """The cascade for jobs that read it more than once (several branches, or a
    numbering that joins the rows with their own counts): the chart-joined lines
    with their collection keys are checkpointed first, so the ledger scan and the
    Unicode fold run once per job and every branch starts from the written copy.
    With ``columns`` it holds only these and what the cascade reads."""
    return cz.classify_tables(load_tables(spark, root, **kw), cfg, materialize=checkpointed, columns=columns)


def classify_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Route and destination of every kept ledger line, all periods."""
    return classification(spark, root).classified.select(*cz.CLASSIFIED_COLUMNS)


def union_routes(spark: SparkSession, root: str) -> DataFrame:
    """The six route outputs stacked in rank order."""
    return classification(spark, root).classified.select("row_no", "route", "route_rank")


def collection_routing(spark: SparkSession, root: str) -> DataFrame:
    """Collection lines routed by the cost map and group overrides (rank 1)."""
    c = classification(spark, root)
    return c.collection_routed.select(
        "row_no", "entry_id", "period", "account", "supplier", "memo", "destination_account", "amount"
    )


def exclude_classes(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines outside the excluded classes (null class kept)."""
    t = load_tables(spark, root, with_predictions=False, with_registry=False)
    return cz.exclude_classes(t.ledger, DEFAULT_CONFIG).select("row_no", "class_name", "amount")


def enrich_with_chart(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines with management account and package, one row per chart match."""
    t = load_tables(spark, root, with_predictions=False, with_registry=False)
    kept = cz.exclude_classes(t.ledger, DEFAULT_CONFIG)
    out = cz.enrich_with_chart(kept, t.chart, DEFAULT_CONFIG)
    return out.select("row_no", "account", "management_account", "package", "amount")


def split_collections(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger line with its collection flag."""
    t = load_tables(spark, root, with_predictions=False, with_registry=False)
    return t.ledger.select("row_no", cz.is_collection(DEFAULT_CONFIG).alias("is_collection"))


def collection_keys(spark: SparkSession, root: str) -> DataFrame:
    """Normalised memo and supplier join keys of every ledger line."""
    t = load_tables(spark, root, with_predictions=False, with_registry=False)
    return cz.with_collection_keys(t.ledger, DEFAULT_CONFIG).select("row_no", "memo_key", "supplier_key")


def cost_map_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cost-map rows with their normalised keys."""
    t = load_tables(spark, root, with_predictions=False, with_registry=False)
    return cz.cost_map_keys(t.cost_map)


def _collection_lines(spark: SparkSession, root: str):
    t = load_tables(spark, root, with_predictions=False, with_registry=False)
    kept = cz.exclude_classes(t.ledger, DEFAULT_CONFIG)
    base = cz.enrich_with_chart(kept, t.chart, DEFAULT_CONFIG)
    _, coll = cz.split_collections(base, DEFAULT_CONFIG)
    return t, coll


def match_cost_map(spark: SparkSession, root: str) -> DataFrame:
    """Collection lines against the cost map: matches, and misses once with matched false."""
    t, coll = _collection_lines(spark, root)
    out = cz.match_cost_map(coll, t.cost_map, DEFAULT_CONFIG)
    return out.select("row_no", "matched", "finalization", "cost_group")


def apply_group_override(spark: SparkSession, root: str) -> DataFrame:
    """Cost-map matches that have a group override, with the override account."""
    t, coll = _collection_lines(spark, root)
    matches = cz.cost_map_matches(coll, t.cost_map, DEFAULT_CONFIG)
    out = cz.apply_group_override(matches, t.group_overrides)
    return out.select("row_no", "cost_group", "destination_account")


def distinct_collections(spark: SparkSession, root: str) -> DataFrame:
    """Overridden collection rows merged when equal in every ledger column but
    row_no and in what the chart, the cost map and the override gave."""
    t, coll = _collection_lines(spark, root)
    matches = cz.cost_map_matches(coll, t.cost_map, DEFAULT_CONFIG)
    over = cz.apply_group_override(matches, t.group_overrides)
    return cz.collapse_repeats(over, cz.COLLECTION_KEY).select("row_no", "entry_id", "destination_account", "amount")


def match_class_account(spark: SparkSession, root: str) -> DataFrame:
    """Cascade input lines matching a (class name, account) rule, one row per rule row."""
    c = classification(spark, root)
    rules = load_tables(spark, root, with_predictions=False, with_registry=False).class_accounts
    side = rules.select(F.col("class_name").alias("_rc"), F.col("account").alias("_ra"))
    out = c.cascade_input.join(
        side, (F.col("class_name") == F.col("_rc")) & (F.col("account") == F.col("_ra")), "inner"
    )
    return out.select("row_no", "class_name", "account", "amount")


def match_class_management(spark: SparkSession, root: str) -> DataFrame:
    """Lines left by the class-account tier matching a (class, management account) pair."""
    c = classification(spark, root)
    out = c.tiers.where(F.col("route_rank") == DEFAULT_CONFIG.management_match.rank)
    return out.select("row_no", "class_name", "management_account", "amount")


def distinct_class_management(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (class name, management account) pairs of the class rules."""
    t = load_tables(spark, root, with_predictions=False, with_registry=False)
    return cz.distinct_class_management(t.class_accounts)


def match_special_class(spark: SparkSession, root: str) -> DataFrame:
    """Lines of classes with special policy rows: consulting or review, per special row."""
    cfg = DEFAULT_CONFIG
    c = classification(spark, root)
    special = (F.col("route_rank") == cfg.consulting.rank) | (
        (F.col("route_rank") == cfg.review.rank) & F.col("treatment").isNotNull()
    )
    out = c.tiers.where(special)
    outcome = F.when(F.col("route_rank") == cfg.consulting.rank, F.lit("consulting")).otherwise(F.lit("review"))
    return out.select("row_no", outcome.alias("outcome"), "destination_account")


def match_class_default(spark: SparkSession, root: str) -> DataFrame:
    """Remaining lines with their class default account, one row per normal policy row."""
    c = classification(spark, root)
    out = c.tiers.where(F.col("route_rank") == DEFAULT_CONFIG.class_default.rank)
    return out.select("row_no", "destination_account", "amount")


def split_policy(spark: SparkSession, root: str) -> DataFrame:
    """Every class policy row with its special flag."""
    t = load_tables(spark, root, with_predictions=False, with_registry=False)
    return cz.split_policy(t.class_policy, DEFAULT_CONFIG)


def integrate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Review lines with their predicted account, or their own without a prediction."""
    c = classification(spark, root)
    out = c.classified.where(F.col("route_rank") == DEFAULT_CONFIG.review.rank)
    return out.select("row_no", "entry_id", "predicted", "destination_account")


def three_way_join(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines against the chart on account: left-only, matched and right-only rows."""
    t = load_tables(spark, root, with_predictions=False, with_registry=False)
    left = t.ledger.select(F.col("row_no").alias("left_row_no"), "account")
    right = t.chart.select(F.col("row_no").alias("right_row_no"), "account")
    j = three_way(left, right, ["account"], ["account"])
    null_long = F.lit(None).cast(T.LongType())
    return (
        j.left_only.select(F.lit("left_only").alias("side"), "left_row_no", null_long.alias("right_row_no"),
                           "account")
        .unionByName(j.matched.select(F.lit("matched").alias("side"), "left_row_no", "right_row_no", "account"))
        .unionByName(j.right_only.select(F.lit("right_only").alias("side"), null_long.alias("left_row_no"),
                                         "right_row_no", "account"))
    )


def first_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """First chart row of each account by sheet order."""
    t = load_tables(spark, root, with_predictions=False, with_registry=False)
    return chart_first_package(t.chart).select("account", "row_no", "package")


def occurrence_number(spark: SparkSession, root: str) -> DataFrame:
    """Occurrence numbers of the classified rows of each (period, entry id)."""
    c = shared_classification(spark, root, columns=())
    return with_occurrence(c.classified, DEFAULT_CONFIG).select("row_no", "entry_id", "route_rank", "occurrence")


def erp_index(spark: SparkSession, root: str) -> DataFrame:
    """ERP index of every classified row: the id, suffixed from its second occurrence on."""
    c = shared_classification(spark, root, columns=())
    x = with_occurrence(c.classified, DEFAULT_CONFIG)
    return x.select("row_no", "entry_id", "occurrence", erp_index_col("entry_id", "occurrence").alias("output"))
