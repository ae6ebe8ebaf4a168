"""Incremental close: lines arrive as files over several runs of the stream; the
committed audit equals the batch close of all lines, with nothing counted twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerflow.operators import cascade as cz
from ledgerflow.operators import reports as rp
from ledgerflow.plans import close
from ledgerflow.plans.incremental import incremental_period_close
from ledgerflow.sources.tables import load_tables
from ledgerflow.streaming.incremental import incremental_audit, ledger_stream, start_incremental_close
from tests import fixtures


def audit_rows(df):
    return sorted(map(tuple, df.select("period", "route", "rows", "amount").collect()), key=str)


def test_restart_resumes_without_loss_or_double_count(spark, scratch):
    t = fixtures.tables(spark)
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    os.makedirs(landing)
    lines = fixtures.LINES
    batches = [lines[:5], lines[5:9], lines[9:]]

    def land(i):
        fixtures.ledger(spark, batches[i]).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))

    def run():
        q = start_incremental_close(ledger_stream(spark, landing + "/*"), t, state, fixtures.CONFIG)
        q.awaitTermination()
        assert q.exception() is None

    land(0)
    run()
    run()
    land(1)
    land(2)
    run()
    want = rp.audit_by_route(cz.classify_tables(t, fixtures.CONFIG).classified, fixtures.CONFIG)
    assert audit_rows(incremental_audit(spark, state)) == audit_rows(want)


def small_root(spark, tables_root, scratch):
    """A copy of the tables whose ledger is still to be written."""
    for name in ("account_chart", "cost_mappings", "group_overrides", "class_account_rules", "class_policies", "predicted_accounts", "cost_center_registry"):
        spark.read.parquet(f"{tables_root}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    return spark.read.parquet(f"{tables_root}/ledger_entries.parquet"), f"{scratch}/ledger_entries.parquet"


def test_many_files_and_a_replaced_ledger(spark, tables_root, scratch):
    lines, path = small_root(spark, tables_root, scratch)
    whole = lambda: audit_rows(rp.audit_by_route(cz.classify_tables(load_tables(spark, scratch), close.DEFAULT_CONFIG).classified, close.DEFAULT_CONFIG))
    # Copies of one line land in different files and calls.
    part = F.pmod(F.col("row_no"), F.lit(3))
    for k in range(3):
        lines.where(part == k).repartition(4).write.mode("append").parquet(path)
        got = audit_rows(incremental_period_close(spark, scratch))
        assert got == whole()
    lines.where("month(period) = 2").write.mode("overwrite").parquet(path)
    got = audit_rows(incremental_period_close(spark, scratch))
    assert got == whole() and {r[0].month for r in got} == {2}
    assert audit_rows(incremental_period_close(spark, scratch)) == got


def test_a_close_returns_the_periods_of_its_ledger(spark, tables_root, scratch):
    lines, path = small_root(spark, tables_root, scratch)
    lines.where("month(period) = 2").write.parquet(path)
    assert {r.period.month for r in close.close_period(spark, scratch).collect()} == {2}
    lines.where("month(period) = 3").write.mode("overwrite").parquet(path)
    assert {r.period.month for r in close.close_period(spark, scratch).collect()} == {3}


def test_an_empty_ledger_gives_empty_tables(spark, tables_root, scratch):
    lines, path = small_root(spark, tables_root, scratch)
    lines.limit(0).write.parquet(path)
    for job in (close.ledger_ingest, close.upsert_consolidated, close.consolidated_sink, close.close_period, incremental_period_close):
        assert job(spark, scratch).count() == 0
