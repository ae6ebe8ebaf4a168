"""The classification cascade: golden hand fixture, reports on it, and the
DuckDB branch-and-union oracle over the table sets."""

from __future__ import annotations

import dataclasses
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import analysis as an
from ledgerflow.operators import cascade as cz
from ledgerflow.operators import reports as rp
from ledgerflow.plans import classification as pc
from tests import fixtures, oracle


@pytest.fixture(scope="module")
def hand(spark):
    t = fixtures.tables(spark)
    return t, cz.classify_tables(t, fixtures.CONFIG)


def test_routes_destinations_and_erp_index(hand):
    t, c = hand
    rows = rp.with_occurrence(c.classified, fixtures.CONFIG).select(
        "row_no", "route_rank", "destination_account", "entry_id", "occurrence"
    ).collect()
    index = lambda r: str(r.entry_id) if r.occurrence == 0 else f"{r.entry_id}_{r.occurrence}"
    got = [(r.row_no, r.route_rank, r.destination_account, index(r)) for r in rows]
    assert sorted(got, key=lambda r: (r[0], r[3])) == fixtures.EXPECTED


def test_audit(hand):
    _, c = hand
    audit = {r.route: (r.rows, r.amount) for r in rp.audit_by_route(c.classified, fixtures.CONFIG).collect()}
    cfg = fixtures.CONFIG
    assert audit == {
        cfg.collection.label: (3, Decimal("20.00")),
        cfg.account_match.label: (1, Decimal("32.00")),
        cfg.management_match.label: (1, Decimal("64.00")),
        cfg.class_default.label: (2, Decimal("4224.00")),
        cfg.consulting.label: (1, Decimal("256.00")),
        cfg.review.label: (3, Decimal("-512.00")),
    }


def test_packages_before_and_after(hand):
    t, c = hand
    got = {r.package: (r.amount_before, r.amount_after)
           for r in rp.package_before_after(c.classified, t.chart, fixtures.CONFIG).collect()}
    assert got == {
        "(sem pacote)": (Decimal("0.00"), Decimal("2304.00")),
        "P1": (Decimal("1908.00"), Decimal("1264.00")),
        "P2": (Decimal("2176.00"), Decimal("516.00")),
    }


def test_exception_reports(hand):
    t, c = hand
    accounts = [(r.code, r.amount) for r in rp.unregistered_accounts(c.not_in_chart, fixtures.CONFIG).collect()]
    assert accounts == [("A9", Decimal("2.00"))]
    centers = [(r.code, r.amount) for r in
               rp.unregistered_cost_centers(t.ledger, t.cost_centers, fixtures.CONFIG).collect()]
    assert centers == [("abc", Decimal("1024.00")), ("99", Decimal("129.00")), (None, Decimal("-2048.00"))]
    assert rp.unregistered_cost_centers(t.ledger, None, fixtures.CONFIG).count() == 0


def test_conservation(hand):
    _, c = hand
    (row,) = an.conservation_check(c).collect()
    assert row.balanced
    assert (row.rows_in, row.rows_out) == (14, 11)
    assert (row.amount_in, row.amount_out) == (Decimal("4099.00"), Decimal("4084.00"))


def test_queue_only_mode_keeps_review_rows_out(spark):
    t = fixtures.tables(spark, with_predictions=False)
    c = cz.classify_tables(t, fixtures.CONFIG, predictions=None)
    ranks = sorted(r.route_rank for r in c.classified.collect())
    assert fixtures.CONFIG.review.rank not in ranks and len(ranks) == 8
    queue = rp.review_queue(c.review).collect()
    assert sorted(q.entry_id for q in queue) == ["10", "11", "12"]
    treatments = {q.entry_id: q.treatment for q in queue}
    assert treatments == {"10": "Utilizar Reclassificador", "11": None, "12": None}


def test_empty_predictions_keep_own_accounts(spark):
    t = fixtures.tables(spark)
    empty = t.predictions.limit(0)
    c = cz.classify_tables(t, fixtures.CONFIG, predictions=empty)
    review = c.classified.where(F.col("route_rank") == 6).select("row_no", "destination_account").collect()
    assert sorted((r.row_no, r.destination_account) for r in review) == [(11, "A1"), (12, "A1"), (13, "A3")]


def test_shuffle_join_of_predictions_gives_same_rows(spark):
    t = fixtures.tables(spark)
    cols = cz.CLASSIFIED_COLUMNS
    a = oracle.spark_bag(cz.classify_tables(t, fixtures.CONFIG).classified, cols)
    shuffled = dataclasses.replace(t, predictions=t.predictions.hint("merge"))
    assert oracle.spark_bag(cz.classify_tables(shuffled, fixtures.CONFIG).classified, cols) == a


def test_duplicate_rules_multiply_lines(spark):
    t = fixtures.tables(spark)
    doubled = t.class_accounts.unionByName(t.class_accounts)
    c = cz.classify(t.ledger, t.chart, t.cost_map, t.group_overrides, doubled, t.class_policy, t.predictions,
                    fixtures.CONFIG)
    rank2 = c.classified.where(F.col("route_rank") == 2).collect()
    assert [r.row_no for r in rank2] == [7, 7]
    assert c.classified.where(F.col("route_rank") > 2).count() == 7


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cascade_matches_branch_and_union_sql(spark, name, tables_root, request):
    root = tables_root if name == "sf0.001" else request.getfixturevalue("odd_root")
    cols = cz.CLASSIFIED_COLUMNS
    got = oracle.spark_bag(pc.classify_ledger(spark, root), cols)
    con = oracle.connect(root)
    want = oracle.duck_bag(con, oracle.sql_file("operators/classified_lines.sql"), cols)
    assert got == want, oracle.diff(got, want)


def test_cascade_at_sf0_01(spark, tables_root):
    root = os.path.join(os.path.dirname(tables_root), "sf0.01")
    cols = cz.CLASSIFIED_COLUMNS
    got = oracle.spark_bag(pc.classify_ledger(spark, root), cols)
    want = oracle.duck_bag(oracle.connect(root), oracle.sql_file("operators/classified_lines.sql"), cols)
    assert got == want, oracle.diff(got, want)


def test_collection_line_keeps_a_row_per_chart_and_cost_map_row(spark):
    t = fixtures.tables(spark)
    repeat = spark.createDataFrame([("A1", "OM9", "P9", 0), ("A1", "OM1", "P5", 9)],
                                   "account string, management_account string, package string, row_no long")
    chart = t.chart.unionByName(repeat)
    c = cz.classify(t.ledger, chart, t.cost_map, t.group_overrides, t.class_accounts, t.class_policy,
                    t.predictions, fixtures.CONFIG)
    rank1 = sorted((r.row_no, r.management_account, r.package)
                   for r in c.classified.where(F.col("route_rank") == 1).collect())
    # A1 has three different chart rows, and line 5 two cost-map rows; the repeated delivery of line 3 is merged.
    charts = [("OM1", "P1"), ("OM1", "P5"), ("OM9", "P9")]
    assert rank1 == [(3, *c) for c in charts] + [(5, *c) for c in charts for _ in range(2)]
    # Outside collections every chart row emits its own row, too.
    assert c.classified.where(F.col("row_no") == 7).count() == 3
