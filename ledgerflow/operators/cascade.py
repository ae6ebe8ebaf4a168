"""The classification cascade: every kept ledger line gets a route and a destination.

Tiers, first applicable wins (rank = position in the final union):

1. class excluded -> dropped; account not in the chart -> dropped (reported)
2. collection line in the cost map whose group has an override -> override account, rank 1
   (in the cost map without an override -> dropped; not in the cost map -> falls through)
3. (class, account) in the class rules -> own account, rank 2
4. (class, management account) among the rule pairs -> own account, rank 3
5. class has special policy rows: consulting -> fixed account, rank 5; scorer -> review
6. class has other policy rows -> class default account, rank 4
7. anything else -> review; review rows take a predicted account if any, rank 6

Every matching rule row emits a row, so duplicated rules multiply lines and
money, as the source workflow does.

Plan shape. All rule tables are small and fixed; Spark broadcasts them under
``spark.sql.autoBroadcastJoinThreshold`` (a size check on the table statistics),
so the whole cascade runs as narrow broadcast-hash joins over the ledger scan
with no shuffle. Tiers are *gated* left joins: a tier's join condition includes
"no earlier tier matched", so one pass assigns all routes and a later rule table
can never multiply an already classified line. Collections are a separate branch
so that their wide dedup shuffles only collection rows. Predictions grow with the
ledger, so Spark chooses how to join them, by entry id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerflow.config import CloseConfig
from ledgerflow.functions.codes import canonical_key
from ledgerflow.functions.text import fold_text, memo_key, strip_whitespace, supplier_key
from ledgerflow.schemas import LEDGER_VALUE_COLUMNS


def _eq(a: Column, b: Column, nulls_match: bool) -> Column:
    return a.eqNullSafe(b) if nulls_match else a == b


# ---------------------------------------------------------------- exclusion, chart


def exclude_classes(ledger: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Lines whose class is not one of the excluded classes; a null class is kept."""
    excluded = F.col("class_name").isin(list(cfg.excluded_classes))
    return ledger.where(~F.coalesce(excluded, F.lit(False)))


def excluded_lines(ledger: DataFrame, cfg: CloseConfig) -> DataFrame:
    """The lines ``exclude_classes`` drops."""
    return ledger.where(F.coalesce(F.col("class_name").isin(list(cfg.excluded_classes)), F.lit(False)))


def _chart_side(chart: DataFrame) -> DataFrame:
    return chart.select(
        F.col("account").alias("_chart_account"),
        "management_account",
        "package",
        F.col("row_no").alias("chart_row_no"),
    )


def enrich_with_chart(lines: DataFrame, chart: DataFrame, cfg: CloseConfig) -> DataFrame:
    """One row per (line, chart row) of equal account: adds management account,
    package and the chart row's position. An account listed twice doubles its lines."""
    side = _chart_side(chart)
    cond = _eq(F.col("account"), F.col("_chart_account"), cfg.nulls_match)
    return lines.join(side, cond, "inner").drop("_chart_account")


def lines_not_in_chart(lines: DataFrame, chart: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Lines whose account matches no chart account (null accounts included)."""
    side = chart.select(F.col("account").alias("_chart_account"))
    cond = _eq(F.col("account"), F.col("_chart_account"), cfg.nulls_match)
    return lines.join(side, cond, "left_anti")


# ---------------------------------------------------------------- collections


def is_collection(cfg: CloseConfig) -> Column:
    """True when shareholder_group contains the collection marker; null is not collection."""
    return F.coalesce(F.col("shareholder_group").contains(cfg.collection_marker), F.lit(False))


def split_collections(lines: DataFrame, cfg: CloseConfig) -> tuple[DataFrame, DataFrame]:
    """(other lines, collection lines)."""
    p = is_collection(cfg)
    return lines.where(~p), lines.where(p)


def with_collection_keys(lines: DataFrame, cfg: CloseConfig, only_collections: bool = False) -> DataFrame:
    """Adds ``memo_key`` and ``supplier_key``. With ``only_collections`` the keys
    are computed for collection lines only (null elsewhere), so the Unicode fold
    runs on no other row."""
    memo, supplier = F.col("memo"), F.col("supplier")
    if only_collections:
        p = is_collection(cfg)
        memo, supplier = F.when(p, memo), F.when(p, supplier)
        mk = F.when(p, memo_key(memo, cfg.memo_delimiter))
        sk = F.when(p, F.coalesce(supplier_key(supplier, cfg.blank_supplier), F.lit("")))
    else:
        mk = memo_key(memo, cfg.memo_delimiter)
        sk = F.coalesce(supplier_key(supplier, cfg.blank_supplier), F.lit(""))
    return lines.withColumns({"memo_key": mk, "supplier_key": sk})


def cost_map_keys(cost_map: DataFrame) -> DataFrame:
    """Distinct raw (memo, supplier, finalization, cost group) rows with their
    normalised keys: no prefix cut and no '0' rule on this side."""
    distinct = cost_map.select("memo", "supplier", "finalization", "cost_group").distinct()
    return distinct.withColumns(
        {
            "memo_key": strip_whitespace(fold_text("memo")),
            "supplier_key": fold_text("supplier"),
        }
    )


def _cost_map_side(cost_map: DataFrame) -> DataFrame:
    return cost_map_keys(cost_map).select(
        F.col("memo").alias("cost_map_memo"),
        F.col("supplier").alias("cost_map_supplier"),
        "finalization",
        "cost_group",
        F.col("memo_key").alias("_cm_memo_key"),
        F.col("supplier_key").alias("_cm_supplier_key"),
    )


def _cost_map_cond() -> Column:
    return (F.col("supplier_key") == F.col("_cm_supplier_key")) & (F.col("memo_key") == F.col("_cm_memo_key"))


def match_cost_map(collection_lines: DataFrame, cost_map: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Collection lines left-joined to the cost map on (supplier_key, memo_key).

    One row per matching cost-map row with ``matched`` true; lines with no match
    appear once with ``matched`` false and null finalization and group.
    """
    keyed = with_collection_keys(collection_lines, cfg)
    side = _cost_map_side(cost_map).withColumn("_cm_hit", F.lit(True))
    out = keyed.join(side, _cost_map_cond(), "left")
    return out.withColumn("matched", F.coalesce(F.col("_cm_hit"), F.lit(False))).drop(
        "_cm_hit", "_cm_memo_key", "_cm_supplier_key"
    )


def cost_map_matches(collection_lines: DataFrame, cost_map: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Matched rows only: one per (collection line, cost-map row) of equal keys."""
    keyed = with_collection_keys(collection_lines, cfg)
    return keyed.join(_cost_map_side(cost_map), _cost_map_cond(), "inner").drop(
        "_cm_memo_key", "_cm_supplier_key"
    )


def apply_group_override(matches: DataFrame, overrides: DataFrame) -> DataFrame:
    """Matched collection rows whose cost group has an override, with its account.
    Groups without an override (null included) drop out."""
    side = overrides.select(F.col("cost_group").alias("_ov_group"), "destination_account")
    return matches.join(side, F.col("cost_group") == F.col("_ov_group"), "inner").drop("_ov_group")


def groups_without_override(matches: DataFrame, overrides: DataFrame) -> DataFrame:
    """Matched collection rows whose cost group has no override; they leave the flow."""
    side = overrides.select(F.col("cost_group").alias("_ov_group"))
    return matches.join(side, F.col("cost_group") == F.col("_ov_group"), "left_anti")


def collapse_repeats(rows: DataFrame, key_columns: list[str]) -> DataFrame:
    """Rows equal in ``key_columns`` collapse to one keeping the smallest row_no
    (nulls compare equal).

    A group-by with a min: Spark aggregates partially before the shuffle, so a
    line delivered many times is merged map-side and no group lands whole in one
    task.
    """
    return rows.groupBy(*key_columns).agg(F.min("row_no").alias("row_no"))


# ---------------------------------------------------------------- class tiers


def distinct_class_management(class_accounts: DataFrame) -> DataFrame:
    """Distinct (class name, management account) pairs of the class rules, nulls kept as values."""
    return class_accounts.select("class_name", "management_account").distinct()


def split_policy(class_policy: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Every policy row with ``special``: treatment is the scorer or the consulting one."""
    special = F.coalesce(F.col("treatment").isin(list(cfg.special_treatments)), F.lit(False))
    return class_policy.withColumn("special", special)


def tiered_policy(class_policy: DataFrame, cfg: CloseConfig) -> DataFrame:
    """The policy rows a line of each class meets: its special rows if it has any,
    else its normal rows. The window runs over the small rule table only."""
    flagged = split_policy(class_policy, cfg)
    w = Window.partitionBy("class_name")
    has_special = F.max(F.col("special").cast("int")).over(w) == 1
    marked = flagged.withColumn("_class_has_special", has_special)
    return marked.where(F.col("special") == F.col("_class_has_special")).drop("_class_has_special")


@dataclass
class TierSides:
    """The three broadcast rule sides of the class tiers."""

    class_accounts: DataFrame
    class_management: DataFrame
    policy: DataFrame


def tier_sides(class_accounts: DataFrame, class_policy: DataFrame, cfg: CloseConfig) -> TierSides:
    ca = class_accounts.select(
        F.col("class_name").alias("_ca_class"), F.col("account").alias("_ca_account"), F.lit(True).alias("_t2")
    )
    cm = distinct_class_management(class_accounts).select(
        F.col("class_name").alias("_cm_class"), F.col("management_account").alias("_cm_mgmt"),
        F.lit(True).alias("_t3"),
    )
    pol = tiered_policy(class_policy, cfg).select(
        F.col("class_name").alias("_p_class"),
        F.col("treatment").alias("_p_treatment"),
        F.col("default_account").alias("_p_default"),
        F.col("special").alias("_p_special"),
        F.lit(True).alias("_tp"),
    )
    return TierSides(ca, cm, pol)


def class_tiers(lines: DataFrame, class_accounts: DataFrame, class_policy: DataFrame,
                cfg: CloseConfig) -> DataFrame:
    """Gated left joins over the class rules.

    Adds ``route_rank`` (2 to 6, 6 being review), ``destination_account`` (null
    for review rows, to be filled from predictions) and ``treatment`` (the special
    treatment that sent a line to review, if any).
    """
    s = tier_sides(class_accounts, class_policy, cfg)
    nm = cfg.nulls_match
    x = lines.join(
        s.class_accounts,
        _eq(F.col("class_name"), F.col("_ca_class"), nm) & _eq(F.col("account"), F.col("_ca_account"), nm),
        "left",
    )
    x = x.join(
        s.class_management,
        _eq(F.col("class_name"), F.col("_cm_class"), nm)
        & _eq(F.col("management_account"), F.col("_cm_mgmt"), nm)
        & F.col("_t2").isNull(),
        "left",
    )
    x = x.join(
        s.policy,
        _eq(F.col("class_name"), F.col("_p_class"), nm) & F.col("_t2").isNull() & F.col("_t3").isNull(),
        "left",
    )
    consulting = F.col("_p_special") & (F.col("_p_treatment") == F.lit(cfg.consulting_treatment))
    rank = (
        F.when(F.col("_t2"), F.lit(cfg.account_match.rank))
        .when(F.col("_t3"), F.lit(cfg.management_match.rank))
        .when(consulting, F.lit(cfg.consulting.rank))
        .when(F.col("_p_special"), F.lit(cfg.review.rank))
        .when(F.col("_tp"), F.lit(cfg.class_default.rank))
        .otherwise(F.lit(cfg.review.rank))
    )
    dest = (
        F.when(F.col("_t2") | F.col("_t3"), F.col("account"))
        .when(consulting, F.lit(cfg.consulting_account))
        .when(F.col("_p_special"), F.lit(None).cast(T.StringType()))
        .when(F.col("_tp"), F.col("_p_default"))
    )
    treatment = F.when(F.col("_p_special") & ~consulting, F.col("_p_treatment"))
    out = x.withColumns(
        {"route_rank": rank.cast(T.IntegerType()), "destination_account": dest, "treatment": treatment}
    )
    return out.drop(*[c for c in out.columns if c.startswith(("_ca_", "_cm_", "_p_", "_t"))])


# ---------------------------------------------------------------- predictions


def _prediction_side(predictions: DataFrame, entry_type: T.DataType) -> DataFrame:
    ptype = predictions.schema["entry_id"].dataType
    key = F.col("entry_id")
    if ptype != entry_type:
        key = canonical_key(key, ptype)
    return predictions.select(key.alias("_pred_entry"), F.col("adjusted_account").alias("_pred_account"))


def _line_key(lines: DataFrame, predictions: DataFrame) -> Column:
    etype = lines.schema["entry_id"].dataType
    if predictions.schema["entry_id"].dataType != etype:
        return canonical_key(F.col("entry_id"), etype)
    return F.col("entry_id")


def integrate_predictions(rows: DataFrame, predictions: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Review rows (rank 6) take ``adjusted_account`` of each prediction of equal
    entry id, even a null one, and ``predicted`` true; review rows without a
    prediction keep their own account. Other ranks pass unchanged. Null entry ids
    never match; predictions with no line are ignored."""
    side = _prediction_side(predictions, rows.schema["entry_id"].dataType)
    review = F.col("route_rank") == F.lit(cfg.review.rank)
    # Only rows that can have a prediction meet them, since predictions may need a shuffle.
    asks = review & F.col("entry_id").isNotNull()
    own = F.when(review, F.col("account")).otherwise(F.col("destination_account"))
    rest = rows.where(~asks).withColumns({"destination_account": own, "predicted": F.lit(False)})
    x = rows.where(asks).join(side, _line_key(rows, predictions) == F.col("_pred_entry"), "left")
    predicted = F.col("_pred_entry").isNotNull()
    dest = F.when(predicted, F.col("_pred_account")).otherwise(F.col("account"))
    asked = x.withColumns({"destination_account": dest, "predicted": predicted}).drop("_pred_entry", "_pred_account")
    return rest.unionByName(asked)


# ---------------------------------------------------------------- whole cascade


@dataclass
class Classification:
    """Lazy intermediates and results of one classification."""

    ledger: DataFrame
    after_exclusion: DataFrame
    excluded: DataFrame
    not_in_chart: DataFrame
    after_chart: DataFrame
    collections: DataFrame
    cost_map_matches: DataFrame
    lost_collections: DataFrame
    overridden: DataFrame
    collection_routed: DataFrame
    cascade_input: DataFrame
    tiers: DataFrame
    review: DataFrame
    classified: DataFrame
    cfg: CloseConfig
    persisted: tuple = ()


# Collection rows equal in all of these are one line delivered more than once: every
# ledger column but row_no, and what the chart, the cost map and the override gave.
COLLECTION_KEY = [*LEDGER_VALUE_COLUMNS, "management_account", "package", "finalization", "cost_group", "destination_account"]


# Ledger columns that the cascade itself reads.
CASCADE_COLUMNS = ("row_no", "entry_id", "period", "account", "class_name", "shareholder_group", "amount")


def line_digest() -> Column:
    """One value for all ledger columns but row_no: equal for a line delivered more than once."""
    text = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in LEDGER_VALUE_COLUMNS]))
    return F.sha2(text, 256)


def route_label(cfg: CloseConfig) -> Column:
    """Route label of a ``route_rank``."""
    expr = None
    for r in cfg.routes:
        cond = F.col("route_rank") == F.lit(r.rank)
        expr = F.when(cond, F.lit(r.label)) if expr is None else expr.when(cond, F.lit(r.label))
    return expr


def classify(ledger: DataFrame, chart: DataFrame, cost_map: DataFrame, group_overrides: DataFrame,
             class_accounts: DataFrame, class_policy: DataFrame, predictions: DataFrame | None,
             cfg: CloseConfig, persist_level=None, materialize=None,
             columns: tuple[str, ...] | None = None) -> Classification:
    """Compose the whole cascade lazily; only ``materialize`` may start a Spark job here.

    ``predictions`` None means queue-only mode: review rows are not classified and
    appear only in ``review``. With ``persist_level`` the chart-joined lines with
    their collection keys are persisted, so that a job deriving several outputs
    scans the ledger and runs the Unicode fold once; lost blocks are rebuilt from
    lineage. ``materialize`` (a DataFrame -> DataFrame function such as a
    checkpoint) is applied to the same intermediate instead. ``columns`` names the
    ledger columns that the caller reads besides ``CASCADE_COLUMNS``: the others are
    dropped first, and ``line_digest`` stands for them where equal collection lines merge.
    """
    kept = exclude_classes(ledger, cfg)
    base = enrich_with_chart(kept, chart, cfg)
    # Keys are computed once, for collection lines only, and shared by both branches.
    keyed = with_collection_keys(base, cfg, only_collections=True)
    if columns is not None:
        of_chart = ("management_account", "package", "chart_row_no", "memo_key", "supplier_key")
        wanted = dict.fromkeys([*CASCADE_COLUMNS, *cfg.scope_columns, *columns, *of_chart])
        keyed = keyed.select(*wanted, F.when(is_collection(cfg), line_digest()).alias("line_digest"))
    if persist_level is not None:
        keyed = keyed.persist(persist_level)
    elif materialize is not None:
        keyed = materialize(keyed)
    key_cols = ["memo_key", "supplier_key"]

    # Collections branch: only collection rows reach the cost map and the dedup shuffle.
    coll_keyed = keyed.where(is_collection(cfg))
    matches = coll_keyed.join(_cost_map_side(cost_map), _cost_map_cond(), "inner").drop(
        "_cm_memo_key", "_cm_supplier_key", *key_cols
    )
    overridden = apply_group_override(matches, group_overrides)
    same = [c for c in [*COLLECTION_KEY, "line_digest"] if c in overridden.columns]
    routed = collapse_repeats(overridden, same).drop("finalization", "cost_group", "line_digest").withColumns(
        {
            "route_rank": F.lit(cfg.collection.rank).cast(T.IntegerType()),
            "treatment": F.lit(None).cast(T.StringType()),
            "predicted": F.lit(False),
        }
    )

    # Cascade branch: other lines plus collection lines that missed the cost map.
    # The same cost-map side as above, so Spark builds and broadcasts it once.
    cascade_in = keyed.join(_cost_map_side(cost_map), _cost_map_cond(), "left_anti").drop(*key_cols)
    tiers = class_tiers(cascade_in, class_accounts, class_policy, cfg)
    review = tiers.where(F.col("route_rank") == F.lit(cfg.review.rank))

    if predictions is None:
        decided = tiers.where(F.col("route_rank") != F.lit(cfg.review.rank)).withColumn("predicted", F.lit(False))
    else:
        decided = integrate_predictions(tiers, predictions, cfg)

    cols = routed.columns
    classified = routed.unionByName(decided.select(*cols)).withColumn("route", route_label(cfg))
    return Classification(
        ledger=ledger,
        after_exclusion=kept,
        excluded=excluded_lines(ledger, cfg),
        not_in_chart=lines_not_in_chart(kept, chart, cfg),
        after_chart=keyed.drop(*key_cols),
        collections=coll_keyed.drop(*key_cols),
        cost_map_matches=matches,
        lost_collections=groups_without_override(matches, group_overrides),
        overridden=overridden,
        collection_routed=routed.withColumn("route", route_label(cfg)),
        cascade_input=cascade_in,
        tiers=tiers,
        review=review,
        classified=classified,
        cfg=cfg,
        persisted=(keyed,) if persist_level is not None else (),
    )


def classify_tables(tables, cfg: CloseConfig, predictions: DataFrame | None = "default",
                    persist_level=None,
                    materialize=None, columns: tuple[str, ...] | None = None) -> Classification:
    """``classify`` over a ``LedgerTables`` set; ``predictions`` overrides the set's table."""
    preds = tables.predictions if isinstance(predictions, str) else predictions
    return classify(
        tables.ledger, tables.chart, tables.cost_map, tables.group_overrides, tables.class_accounts,
        tables.class_policy, preds, cfg, persist_level, materialize, columns,
    )


def release(c: Classification) -> None:
    """Drop the persisted branch results of a classification."""
    for df in c.persisted:
        df.unpersist()


CLASSIFIED_COLUMNS = [
    "row_no", "entry_id", "period", "account", "class_name", "management_account", "package",
    "route", "route_rank", "destination_account", "amount",
]
