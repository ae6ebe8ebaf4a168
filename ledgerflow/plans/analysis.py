"""Analytic report jobs over a table folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG
from ledgerflow.operators import analysis as an
from ledgerflow.operators import cascade as cz
from ledgerflow.operators import outcomes, predicted
from ledgerflow.operators import reports as rp
from ledgerflow.plans.classification import classification, shared_classification
from ledgerflow.sources.tables import load_tables


def account_movement_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Money moved from each original account to each destination, per period and route."""
    return an.account_movement_matrix(classification(spark, root).classified)


def late_entry_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per period by months of posting delay."""
    return an.late_entry_report(load_tables(spark, root, False, False).ledger)


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines delivered more than once."""
    return an.duplicate_delivery_report(load_tables(spark, root, False, False).ledger)


def lost_collection_report(spark: SparkSession, root: str) -> DataFrame:
    """Collection matches dropped for lack of a group override."""
    return an.lost_collection_report(classification(spark, root))


def rule_usage(spark: SparkSession, root: str) -> DataFrame:
    """Lines and money each class-account rule classified."""
    t = load_tables(spark, root)
    c = cz.classify_tables(t, DEFAULT_CONFIG)
    return an.rule_usage(c.classified, t.class_accounts, DEFAULT_CONFIG)


def class_policy_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Value classes with more than one policy row."""
    return an.class_policy_conflicts(load_tables(spark, root, False, False).class_policy)


def chart_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts listed more than once in the chart."""
    return an.chart_duplicate_accounts(load_tables(spark, root, False, False).chart)


def cost_map_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Normalised cost-map keys with more than one outcome."""
    return an.cost_map_conflicts(cz.cost_map_keys(load_tables(spark, root, False, False).cost_map))


def top_collection_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest collection suppliers per period."""
    return an.top_collection_suppliers(classification(spark, root).classified, DEFAULT_CONFIG)


def fan_out_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and money added by repeated rule matches, per period and route."""
    return an.fan_out_report(classification(spark, root).classified)


def conservation_check(spark: SparkSession, root: str) -> DataFrame:
    """Money and rows in against out per period, with the reconciliation flag."""
    return an.conservation_check(shared_classification(spark, root, columns=()))


def entry_balance_report(spark: SparkSession, root: str) -> DataFrame:
    """Each journal entry's ledger amount against its classified amount."""
    return an.entry_balance_report(load_tables(spark, root, False, False).ledger, classification(spark, root).classified)


def period_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How lines that came after a period's first close changed its amount per destination."""
    t = load_tables(spark, root)
    first = replace(t, ledger=an.seen_at_first_close(t.ledger))
    closes = [cz.classify_tables(x, DEFAULT_CONFIG).classified for x in (first, t)]
    return an.period_restatement(*closes)


def cost_map_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Cost-map keys that collection lines missed because of how their memo was cut."""
    t = load_tables(spark, root, False, False)
    lines = cz.enrich_with_chart(cz.exclude_classes(t.ledger, DEFAULT_CONFIG), t.chart, DEFAULT_CONFIG)
    _, collections = cz.split_collections(lines, DEFAULT_CONFIG)
    unmatched = cz.match_cost_map(collections, t.cost_map, DEFAULT_CONFIG).where("not matched")
    return an.cost_map_near_misses(unmatched, cz.cost_map_keys(t.cost_map))


def prediction_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How supplied predictions cover the review lines of each period."""
    t = load_tables(spark, root)
    return an.prediction_coverage(shared_classification(spark, root, columns=()), t.predictions)


def review_backlog_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Review rows and money per value class and period."""
    t = load_tables(spark, root, with_predictions=False)
    c = cz.classify_tables(t, DEFAULT_CONFIG, predictions=None)
    return an.review_backlog_by_class(c.review, t.class_policy)


def package_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each package's amount after reclassification across periods, with its monthly change."""
    t = load_tables(spark, root)
    c = cz.classify_tables(t, DEFAULT_CONFIG)
    first = t.ledger.agg(F.min("period")).first()[0]
    return an.package_trend(rp.package_before_after(c.classified, t.chart, DEFAULT_CONFIG), first)


def cost_center_exception_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each unregistered cost center across periods."""
    t = load_tables(spark, root, with_predictions=False)
    return an.cost_center_exception_trend(rp.unregistered_cost_centers(t.ledger, t.cost_centers, DEFAULT_CONFIG))


def supplier_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Raw supplier spellings that fold onto the same key."""
    t = load_tables(spark, root, False, False)
    return an.supplier_key_collisions(cz.with_collection_keys(t.ledger, DEFAULT_CONFIG))


def approx_distinct_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct folded suppliers per period and route."""
    return an.approx_distinct_suppliers(classification(spark, root).classified, DEFAULT_CONFIG)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per route."""
    return an.approx_amount_quantiles(classification(spark, root).classified)


def ledger_line_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How the close treated every ledger line."""
    return outcomes.ledger_line_outcomes(shared_classification(spark, root, columns=()))


def management_statement(spark: SparkSession, root: str) -> DataFrame:
    """Reclassified amounts by package and account: month, year to date and a year earlier."""
    t = load_tables(spark, root)
    return outcomes.management_statement(cz.classify_tables(t, DEFAULT_CONFIG).classified, t.chart, DEFAULT_CONFIG)


def prediction_threshold_impact(spark: SparkSession, root: str) -> DataFrame:
    """What a minimum confidence for predictions would change in each month's close."""
    t = load_tables(spark, root)
    return predicted.prediction_threshold_impact(cz.classify_tables(t, DEFAULT_CONFIG).review, t.predictions)


def suggested_class_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Default accounts for classes in review, as predictions chose them."""
    t = load_tables(spark, root)
    return predicted.suggested_class_defaults(cz.classify_tables(t, DEFAULT_CONFIG).review, t.predictions)
