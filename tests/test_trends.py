"""Trend reports against a plain-Python statement of the same rule."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG
from ledgerflow.operators import analysis as an
from ledgerflow.operators import reports as rp
from ledgerflow.plans import analysis
from ledgerflow.plans.classification import classification
from ledgerflow.sources.tables import load_tables


def month_before(d: datetime.date) -> datetime.date:
    return datetime.date(d.year - 1, 12, 1) if d.month == 1 else datetime.date(d.year, d.month - 1, 1)


def expected_trend(rows, first_period):
    """change = amount after minus the package's amount one calendar month
    earlier (0 when that month is missing); null for the first month of the data."""
    amounts = {(r.package, r.period): r.amount_after for r in rows}
    out = set()
    for (package, period), amount in amounts.items():
        if period is None or period == first_period:
            change = None
        else:
            change = amount - amounts.get((package, month_before(period)), 0)
        out.add((package, period, amount, change))
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_package_trend_matches_month_before_rule(spark, which, tables_root, request):
    root = tables_root if which == "sf0.001" else request.getfixturevalue("odd_root")
    got = {tuple(r) for r in analysis.package_trend(spark, root).collect()}
    t = load_tables(spark, root)
    packages = rp.package_before_after(classification(spark, root).classified, t.chart, DEFAULT_CONFIG).collect()
    first = t.ledger.agg(F.min("period")).first()[0]
    assert got == expected_trend(packages, first)


def test_package_trend_skips_a_missing_month(spark):
    d = datetime.date
    rows = [("P1", d(2026, 1, 1), 5), ("P1", d(2026, 2, 1), 7), ("P1", d(2026, 4, 1), 11), ("P2", d(2026, 2, 1), 3)]
    packages = spark.createDataFrame(rows, "package string, period date, amount_after int").withColumn(
        "amount_after", F.col("amount_after").cast(rp.MONEY)
    )
    got = {(r.package, r.period): r.change for r in an.package_trend(packages, d(2026, 1, 1)).collect()}
    assert got == {
        ("P1", d(2026, 1, 1)): None,
        ("P1", d(2026, 2, 1)): 2,
        ("P1", d(2026, 4, 1)): 11,
        ("P2", d(2026, 2, 1)): 3,
    }
