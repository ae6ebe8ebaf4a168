"""Reports over the classification, checked against DuckDB statements built on
the branch-and-union classification SQL, and sketches against exact counts."""

from __future__ import annotations

import pytest

from ledgerflow.plans import analysis
from tests import oracle

CLASSIFIED = oracle.sql_file("operators/classified_lines.sql")

REPORT_SQL = {
    "account_movement_matrix": f"""
        SELECT period, account, destination_account, route, count(*) AS rows,
               CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS amount
        FROM ({CLASSIFIED})
        WHERE destination_account IS NULL OR destination_account <> account
        GROUP BY ALL""",
    "fan_out_report": f"""
        WITH c AS ({CLASSIFIED}),
        per_line AS (SELECT period, route, row_no, count(*) AS n, sum(amount) AS a, any_value(amount) AS one
                     FROM c GROUP BY ALL)
        SELECT period, route, count(*) AS lines, sum(n) AS rows, sum(n) - count(*) AS extra_rows,
               CAST(coalesce(sum(a), 0) - coalesce(sum(one), 0) AS DECIMAL(18, 2)) AS extra_amount
        FROM per_line GROUP BY ALL""",
    "top_collection_suppliers": f"""
        WITH g AS (
            SELECT period, CASE WHEN supplier IS NULL OR supplier = '0' THEN '' ELSE fold_text(supplier) END
                       AS supplier_key,
                   CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS amount
            FROM ({CLASSIFIED}) WHERE route_rank = 1 GROUP BY ALL),
        r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY amount DESC, supplier_key) AS rank FROM g)
        SELECT period, CAST(rank AS INTEGER) AS rank, supplier_key, amount FROM r WHERE rank <= 10""",
}

JOBS = {
    "account_movement_matrix": analysis.account_movement_matrix,
    "fan_out_report": analysis.fan_out_report,
    "top_collection_suppliers": analysis.top_collection_suppliers,
}


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_report_matches_sql(spark, name, which, tables_root, request):
    root = tables_root if which == "sf0.001" else request.getfixturevalue("odd_root")
    df = JOBS[name](spark, root)
    got = oracle.spark_bag(df, df.columns)
    want = oracle.duck_bag(oracle.connect(root), REPORT_SQL[name], df.columns)
    assert got == want, oracle.diff(got, want)


def test_approximate_distinct_suppliers_within_five_percent(spark, odd_root):
    got = {(r.period, r.route): r.suppliers for r in analysis.approx_distinct_suppliers(spark, odd_root).collect()}
    con = oracle.connect(odd_root)
    exact = con.execute(f"""
        SELECT period, route,
               count(DISTINCT CASE WHEN supplier IS NULL OR supplier = '0' THEN '' ELSE fold_text(supplier) END)
        FROM ({CLASSIFIED}) GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for period, route, n in exact:
        assert abs(got[(period, route)] - n) <= 0.05 * n


def test_approximate_quantiles_within_one_percent_of_rank(spark, odd_root):
    got = {r.route: r for r in analysis.approx_amount_quantiles(spark, odd_root).collect()}
    con = oracle.connect(odd_root)
    rows = con.execute(f"SELECT route, amount FROM ({CLASSIFIED}) WHERE amount IS NOT NULL").fetchall()
    by_route = {}
    for route, amount in rows:
        by_route.setdefault(route, []).append(float(amount))
    for route, values in by_route.items():
        values.sort()
        n = len(values)
        assert got[route].rows == n
        for q, est in ((0.5, got[route].p50), (0.9, got[route].p90)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
