"""What a new delivery of rules changes: one ledger classified under several rule sets.

Lines that the rules can't tell apart are counted together first, so the ledger is read
once however many rule sets there are; only the counts meet every version of the rules.
The tables of rules carry a ``version`` (a date); chart, overrides and predictions are
the same for all.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import CloseConfig
from ledgerflow.operators import cascade as cz
from ledgerflow.operators.reports import money_sum
from ledgerflow.schemas import LEDGER_VALUE_COLUMNS
from ledgerflow.session import checkpointed
from ledgerflow.sources.tables import LedgerTables

# All that the rules look at.
KIND = ["memo_key", "supplier_key", "class_name", "account", "management_account"]


def _of_version(text: str) -> Column:
    """``text`` made a key of its version, so that rules only meet lines of their own; null stays null."""
    return F.concat(F.col("version").cast("string"), F.lit("|"), F.col(text))


def _join_kinds(rows: DataFrame, kinds: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``kinds`` of equal kind, nulls included; the columns of the kind stay once."""
    kinds = kinds.withColumnsRenamed({c: f"of_{c}" for c in KIND})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in KIND])
    return rows.join(kinds, same, how).drop(*[f"of_{c}" for c in KIND])


def _line_kinds(lines: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Lines and their amount for each kind; ``once`` and ``amount_once`` count equal collection lines as one."""
    other = lines.where(~cz.is_collection(cfg)).groupBy(*KIND).agg(F.count("*").alias("lines"), money_sum().alias("amount"))
    copies = lines.where(cz.is_collection(cfg)).groupBy(*LEDGER_VALUE_COLUMNS, "management_account", "package", "memo_key", "supplier_key")
    copies = copies.agg(F.count("*").alias("n")).withColumn("amount", F.coalesce("amount", F.lit(0)))
    collections = copies.groupBy(*KIND).agg(
        F.sum("n").alias("lines"), money_sum(F.col("n") * F.col("amount")).alias("amount"), F.count("*").alias("once"), money_sum().alias("amount_once")
    )
    return collections.unionByName(other, allowMissingColumns=True)


def destinations_by_version(tables: LedgerTables, versions: list[date], cfg: CloseConfig) -> DataFrame:
    """Classified ``rows`` and their ``amount`` per version and destination account.

    A kind of line takes the same way through the cascade as each of its lines would.
    Only kinds that some version sends to review are joined with the predictions.
    """
    kept = cz.enrich_with_chart(cz.exclude_classes(tables.ledger, cfg), tables.chart, cfg)
    lines = cz.with_collection_keys(kept, cfg, only_collections=True)
    kinds = checkpointed(_line_kinds(lines, cfg))
    every = kinds.withColumn("version", F.explode(F.array(*[F.lit(v) for v in versions]).cast("array<date>")))

    costs = tables.cost_map.withColumns({"supplier": F.coalesce("supplier", F.lit(""))}).withColumn("supplier", _of_version("supplier"))
    side = cz.cost_map_keys(costs).select("memo_key", F.col("supplier_key").alias("versioned"), "finalization", "cost_group").distinct()
    keyed = every.withColumn("versioned", _of_version("supplier_key"))
    routed = cz.apply_group_override(keyed.join(side, ["memo_key", "versioned"]), tables.group_overrides)
    routed = routed.select("version", "destination_account", F.col("once").alias("rows"), F.col("amount_once").alias("amount"))

    rest = keyed.join(side, ["memo_key", "versioned"], "left_anti").drop("versioned")
    rest = rest.withColumns({"own_class": F.col("class_name"), "class_name": _of_version("class_name")})
    rules = [t.withColumn("class_name", _of_version("class_name")) for t in (tables.class_accounts, tables.class_policy)]
    tiers = checkpointed(cz.class_tiers(rest, *rules, cfg).withColumn("class_name", F.col("own_class")).drop("own_class"))
    in_review = F.col("route_rank") == cfg.review.rank
    decided = tiers.where(~in_review).select("version", "destination_account", F.col("lines").alias("rows"), "amount")

    review = tiers.where(in_review).select("version", *KIND)
    asked = review.select(*KIND).distinct()
    reviewed = _join_kinds(lines, asked, "left_semi").select(*KIND, "entry_id", "amount", F.lit(cfg.review.rank).alias("route_rank"))
    reviewed = reviewed.withColumn("destination_account", F.lit(None).cast("string"))
    answers = cz.integrate_predictions(reviewed, tables.predictions, cfg).groupBy(*KIND, "destination_account")
    answers = answers.agg(F.count("*").alias("rows"), money_sum().alias("amount"))
    answered = _join_kinds(review, answers).select("version", "destination_account", "rows", "amount")

    found = routed.union(decided).union(answered).groupBy("version", "destination_account")
    return found.agg(F.sum("rows").alias("rows"), money_sum().alias("amount"))


def revision_impact(tables: LedgerTables, versions: list[date], cfg: CloseConfig) -> DataFrame:
    """Destination accounts whose rows or amount differ from those under the version before.

    The earliest version has none before it and gives no rows; a null destination is a
    value of its own.
    """
    order = sorted(versions)
    found = checkpointed(destinations_by_version(tables, order, cfg))
    steps = found.sparkSession.createDataFrame(list(zip(order, order[1:], strict=False)), "older date, newer date")

    def side(name: str, version: str) -> DataFrame:
        rows = found.join(F.broadcast(steps), F.col("version") == F.col(version))
        return rows.select(F.col("newer").alias("rules_period"), "destination_account", F.col("rows").alias(f"rows_{name}"), F.col("amount").alias(f"amount_{name}"))

    both = side("before", "older").unionByName(side("after", "newer"), allowMissingColumns=True).groupBy("rules_period", "destination_account")
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    both = both.agg(count("rows_before"), count("rows_after"), *[money_sum(c).alias(c) for c in ("amount_before", "amount_after")])
    return both.where("rows_before != rows_after or amount_before != amount_after")
