"""Restated closes against SQL, and cost-map keys that collection lines nearly match."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from ledgerflow.operators import analysis as an
from ledgerflow.operators import cascade as cz
from ledgerflow.plans import analysis
from tests import fixtures, oracle

EARLY = """CREATE TABLE early AS SELECT * FROM ledger_entries
WHERE loaded_at < date_trunc('month', period) + INTERVAL 1 MONTH + INTERVAL 10 DAY"""
TOTALS = "SELECT period, destination_account, coalesce(sum(amount), 0) FROM ({}) GROUP BY ALL"


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_restatement_matches_two_closes_in_sql(spark, which, tables_root, request):
    root = tables_root if which == "sf0.001" else request.getfixturevalue("odd_root")
    con = oracle.connect(root)
    con.execute(EARLY)
    sql = oracle.sql_file("operators/classified_lines.sql")
    first, restated = (
        {(p, d): a for p, d, a in con.execute(TOTALS.format(s)).fetchall()}
        for s in (sql.replace("FROM ledger_entries", "FROM early"), sql)
    )
    got = {(r.period, r.destination_account): tuple(r)[2:] for r in analysis.period_restatement(spark, root).collect()}
    assert first != restated
    assert got == {k: (a := first.get(k, 0), b := restated.get(k, 0), b - a) for k in first.keys() | restated.keys()}


def test_near_misses_look_at_the_whole_memo(spark):
    t = fixtures.tables(spark)
    # Made-up lines: two hold the key before the dash, one has another supplier, one matches.
    lines = fixtures.ledger(spark, [
        (1, 1, "A1", "C1", "Cobrança", "0", "CÚSTAS - processo", 1, "10"),
        (2, 2, "A1", "C1", "Cobrança", None, "Cus tas-x", 2, "10"),
        (3, 3, "A1", "C1", "Cobrança", "Y", "Custas-x", 4, "10"),
        (4, 4, "A1", "C1", "Cobrança", "0", "Custas", 8, "10"),
    ])
    missed = cz.match_cost_map(lines, t.cost_map, fixtures.CONFIG).where("not matched")
    got = an.cost_map_near_misses(missed.unionByName(missed), cz.cost_map_keys(t.cost_map)).collect()
    assert [tuple(r) for r in got] == [("", "custas", ["AJUIZAMENTO"], 2, Decimal("3.00"))]


def test_near_misses_find_what_a_full_comparison_finds(spark):
    # Made-up memos and keys of few letters, so that many keys share pieces; one supplier holds most.
    rng = random.Random(5)
    text = lambda letters, most: "".join(rng.choice(letters) for _ in range(rng.randint(0, most)))
    supplier = lambda: rng.choice(["", "", "", "x", "y"])
    lines = [(i, Decimal(i), supplier(), text("abé😀", 40)) for i in range(400)]
    lines += [(400, None, "", None), (401, Decimal(1), "", "ab" * 20_000)]
    keys = {(supplier(), text("abe😀", 9)) for _ in range(150)}
    expected = {}
    for who, key in keys:
        found = [amount or 0 for _, amount, s, memo in lines if s == who and key and key in (memo or "").replace("é", "e")]
        if found:
            expected[who, key] = (["G"], len(found), sum(found))
    unmatched = spark.createDataFrame(lines, "row_no long, amount decimal(18,2), supplier_key string, memo string")
    chart = spark.createDataFrame([(*k, g) for k in keys for g in ("G", None)], "supplier_key string, memo_key string, cost_group string")
    got = an.cost_map_near_misses(unmatched, chart).collect()
    assert len(got) == len(expected) > 50
    assert {(r.supplier_key, r.memo_key): tuple(r)[2:] for r in got} == expected
