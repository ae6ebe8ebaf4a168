"""Line outcomes, the management statement and the reports on predictions, each against a
plain-Python statement of its rule over the classified rows."""

from __future__ import annotations

import dataclasses
import datetime
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerflow.config import DEFAULT_CONFIG
from ledgerflow.operators import cascade as cz
from ledgerflow.plans import analysis
from ledgerflow.schemas import LEDGER_VALUE_COLUMNS
from ledgerflow.sources.tables import load_tables


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, tables_root):
    return tables_root if request.param == "sf0.001" else request.getfixturevalue("odd_root")


def test_line_outcomes(spark, root):
    t = load_tables(spark, root)
    c = cz.classify_tables(t, DEFAULT_CONFIG)
    rows = defaultdict(list)
    for r in c.classified.collect():
        rows[r.row_no].append(r)
    steps = {name: {r.row_no for r in df.select("row_no").collect()} for name, df in
             {"excluded_class": c.excluded, "account_not_in_chart": c.not_in_chart, "over": c.overridden, "no_group_override": c.lost_collections}.items()}
    ledger, first = t.ledger.collect(), {}
    for r in ledger:
        if r.row_no in steps["over"]:
            key = tuple(r[c] for c in LEDGER_VALUE_COLUMNS)
            first[key] = min(first.get(key, r.row_no), r.row_no)
    want = set()
    for r in ledger:
        mine = rows.get(r.row_no, [])
        into = first.get(tuple(r[c] for c in LEDGER_VALUE_COLUMNS)) if r.row_no in steps["over"] and not mine else None
        outcome = "classified" if mine else "merged" if into else next(s for s in ("excluded_class", "account_not_in_chart", "no_group_override") if r.row_no in steps[s])
        routes = tuple(route for _, route in sorted({(m.route_rank, m.route) for m in mine}))
        want.add((r.row_no, r.period, outcome, into, routes, tuple(sorted({m.destination_account for m in mine} - {None})), len(mine), sum((m.amount or 0 for m in mine), Decimal(0))))
    got = analysis.ledger_line_outcomes(spark, root).collect()
    assert len(got) == len(ledger)
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in got} == want
    assert {"classified", "excluded_class", "merged"} <= {r.outcome for r in got}


def test_management_statement(spark, root):
    t = load_tables(spark, root)
    package = {}
    for r in sorted(t.chart.collect(), key=lambda r: r.row_no):
        package.setdefault(r.account, r.package)
    amounts, months = defaultdict(Counter), set()
    for r in cz.classify_tables(t, DEFAULT_CONFIG).classified.collect():
        month = r.period and r.period.replace(day=1)
        months.add(month)
        p = (r.destination_account and package.get(r.destination_account)) or DEFAULT_CONFIG.no_package
        for key in (("total", None, None), ("package", p, None), ("account", p, r.destination_account)):
            amounts[month][key] += r.amount or 0
    want = {}
    for m in months:
        to_date = [m] if m is None else [datetime.date(m.year, i, 1) for i in range(1, m.month + 1)]
        prior = None if m is None else m.replace(year=m.year - 1)
        before = amounts[prior] if m and prior in months else {}
        for key in set(before).union(*[amounts[x] for x in to_date if x in months]):
            want[(m, *key)] = (amounts[m].get(key, 0), sum(amounts[x].get(key, 0) for x in to_date if x in months), before.get(key, 0))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in analysis.management_statement(spark, root).collect()}
    assert got == want


def test_prediction_thresholds(spark, root):
    t = load_tables(spark, root)
    got = {(r.period, float(r.threshold)): tuple(r)[2:] for r in analysis.prediction_threshold_impact(spark, root).collect()}
    want = {}
    for limit in (0.0, 0.5, 1.0):
        sure = t.predictions.where(f"greatest(coalesce(nanvl(confidence, 0), 0), 0) >= {limit}")
        entries = {r.entry_id for r in sure.collect()}
        found = defaultdict(list)
        for r in cz.classify_tables(dataclasses.replace(t, predictions=sure), DEFAULT_CONFIG).classified.where("route_rank = 6").collect():
            found[r.period].append(r)
        for period, rows in found.items():
            kept = {r.row_no for r in rows if r.entry_id is not None and r.entry_id in entries}
            moved = sum((r.amount or 0 for r in rows if r.destination_account != r.account), Decimal(0))
            want[period, limit] = (len(kept), len({r.row_no for r in rows} - kept), len(rows), sum((r.amount or 0 for r in rows), Decimal(0)), moved)
    assert {k: v for k, v in got.items() if k[1] in (0.0, 0.5, 1.0)} == want
    assert len(got) == len(want) // 3 * 5


def test_suggested_defaults(spark, root):
    t = load_tables(spark, root)
    accounts = defaultdict(set)
    for r in t.predictions.collect():
        if r.entry_id is not None and r.adjusted_account is not None:
            accounts[r.entry_id].add(r.adjusted_account)
    classes, seen = defaultdict(list), set()
    for r in cz.classify_tables(t, DEFAULT_CONFIG).review.collect():
        if r.row_no not in seen:
            classes[r.class_name].append((r.amount or 0, accounts.get(r.entry_id, set())))
        seen.add(r.row_no)
    want = set()
    for name, lines in classes.items():
        votes = Counter(a for _, voted in lines for a in voted)
        best = min(votes, key=lambda a: (-votes[a], a), default=None)
        voting = sum(bool(voted) for _, voted in lines)
        amount = sum((x for x, voted in lines if best in voted), Decimal(0))
        want.add((name, len(lines), voting, best, votes[best], votes[best] / voting if voting else None, amount))
    assert {tuple(r) for r in analysis.suggested_class_defaults(spark, root).collect()} == want
