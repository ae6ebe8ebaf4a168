"""Rule revisions: several rule sets over one ledger, against a close under each of them."""

from __future__ import annotations

import dataclasses
import datetime
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG
from ledgerflow.operators import cascade as cz
from ledgerflow.operators.revisions import destinations_by_version, revision_impact
from ledgerflow.plans.workbook_close import rule_revision_impact
from ledgerflow.sources.tables import load_tables
from tests import fixtures

JAN, FEB, MAR = (datetime.date(2026, m, 1) for m in (1, 2, 3))


def totals(classified):
    found = classified.groupBy("destination_account").agg(F.count("*").alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("a"))
    return {r.destination_account: (r.n, r.a) for r in found.collect()}


def versioned(spark, sets):
    names = ("class_accounts", "class_policy", "cost_map")
    tables = {}
    for name in names:
        parts = [getattr(t, name).withColumn("version", F.lit(v)) for v, t in sets.items()]
        tables[name] = parts[0]
        for part in parts[1:]:
            tables[name] = tables[name].unionByName(part)
    return dataclasses.replace(next(iter(sets.values())), **tables)


def compare(spark, sets, cfg):
    got = defaultdict(dict)
    for r in destinations_by_version(versioned(spark, sets), list(sets), cfg).collect():
        got[r.version][r.destination_account] = (r.rows, r.amount)
    assert got == {v: totals(cz.classify_tables(t, cfg).classified) for v, t in sets.items()}


def test_each_version_classifies_like_its_own_close(spark):
    t = fixtures.tables(spark)
    compare(spark, {JAN: t, FEB: dataclasses.replace(t, cost_map=t.cost_map.where("memo != 'custas'")), MAR: dataclasses.replace(t, class_policy=t.class_policy.limit(0))}, fixtures.CONFIG)


def test_versions_of_dirty_tables(spark, odd_root):
    t = load_tables(spark, odd_root)
    half = lambda df, k: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) != k)
    compare(spark, {JAN: t, FEB: dataclasses.replace(t, cost_map=half(t.cost_map, 0), class_accounts=half(t.class_accounts, 1), class_policy=half(t.class_policy, 2))}, DEFAULT_CONFIG)


def test_one_changed_rule_moves_exactly_its_accounts(spark):
    t = fixtures.tables(spark)
    # The class default of C4 changes from A4 to A1; its two lines move with it.
    policy = t.class_policy.withColumn("default_account", F.when(F.col("class_name") == "C4", "A1").otherwise(F.col("default_account")))
    sets = {JAN: t, FEB: dataclasses.replace(t, class_policy=policy), MAR: dataclasses.replace(t, class_policy=policy)}
    got = {(r.rules_period, r.destination_account): tuple(r)[2:] for r in revision_impact(versioned(spark, sets), [MAR, JAN, FEB], fixtures.CONFIG).collect()}
    before, after = (totals(cz.classify_tables(sets[v], fixtures.CONFIG).classified) for v in (JAN, FEB))
    assert got == {(FEB, a): (before.get(a, (0, 0))[0], after.get(a, (0, 0))[0], before.get(a, (0, 0))[1], after.get(a, (0, 0))[1]) for a in ("A1", "A4")}
    assert revision_impact(versioned(spark, {JAN: t}), [JAN], fixtures.CONFIG).count() == 0


def test_delivered_rule_sets(spark, tables_root):
    rows = rule_revision_impact(spark, tables_root).collect()
    assert rows and len({(r.rules_period, r.destination_account) for r in rows}) == len(rows)
    assert all((r.rows_before, r.amount_before) != (r.rows_after, r.amount_after) for r in rows)
