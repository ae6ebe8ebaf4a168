"""The close job, its sinks and merges: dynamic period overwrite, exact round
trips, schemas kept for empty reports, the three prediction modes."""

from __future__ import annotations

import dataclasses
import datetime
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import reports as rp
from ledgerflow.operators.analysis import conservation_check, entry_balance_report
from ledgerflow.plans import close
from ledgerflow.plans.workbook_close import close_workbooks
from tests import fixtures


def test_exceptions_keep_schema_when_empty(spark, scratch):
    empty = spark.createDataFrame([], "code string, description string, amount decimal(18,2)")
    close.write_exceptions(empty, empty, scratch)
    for name in close.EXCEPTION_DATASETS:
        df = spark.read.parquet(os.path.join(scratch, name))
        assert df.columns == ["code", "description", "amount"] and df.count() == 0


def test_consolidated_round_trip_keeps_codes(spark, tables_root):
    df = close.consolidated_sink(spark, tables_root)
    direct = close.rp.consolidated_ledger(
        close.cz.classify_tables(close.load_tables(spark, tables_root), close.DEFAULT_CONFIG).classified,
        close.DEFAULT_CONFIG, keep=("period",))
    cols = ["period", "destination_account", "amount"]
    a = sorted(map(tuple, df.select(*cols).collect()), key=str)
    b = sorted(map(tuple, direct.select(*cols).collect()), key=str)
    assert a == b
    accounts = [r.destination_account for r in df.select("destination_account").distinct().collect()]
    assert all(x is None or len(x) == 25 for x in accounts)


def test_upsert_is_idempotent(spark, tables_root):
    df = close.upsert_consolidated(spark, tables_root)
    assert df.count() == df.dropDuplicates().count()
    erp = df.where(F.col("erp_index").isNotNull()).groupBy("period", "erp_index").count()
    assert erp.where(F.col("count") > 1).count() == 0


def test_a_close_replaces_exactly_its_periods(spark, scratch):
    t = fixtures.tables(spark)
    april, may = datetime.date(2031, 4, 1), datetime.date(2031, 5, 1)
    month = lambda p, ledger=t.ledger: dataclasses.replace(t, ledger=ledger.withColumn("period", F.lit(p)))
    rows = lambda res, n, p: sorted(map(str, res.read(spark, n).where(F.col("period") == F.lit(p)).collect()))
    first = close.run_close(spark, month(april), scratch, fixtures.CONFIG)
    before = {n: rows(first, n, april) for n in close.OUTPUTS}
    assert before["exceptions_accounts"]
    second = close.run_close(spark, month(may), scratch, fixtures.CONFIG)
    assert {n: rows(second, n, april) for n in close.OUTPUTS} == before
    # The missing account now stands in the chart, and its exception is gone.
    missing = second.read(spark, "exceptions_accounts").select(F.col("code").alias("account")).distinct()
    chart = t.chart.unionByName(missing.withColumn("row_no", F.lit(10**6).cast("long")), allowMissingColumns=True)
    third = close.run_close(spark, dataclasses.replace(month(may), chart=chart), scratch, fixtures.CONFIG)
    assert not rows(third, "exceptions_accounts", may) and rows(third, "exceptions_accounts", april)


def test_a_close_without_classified_lines_gives_empty_tables(spark, scratch):
    t = fixtures.tables(spark)
    res = close.run_close(spark, dataclasses.replace(t, ledger=t.ledger.limit(0)), scratch, fixtures.CONFIG)
    assert all(res.read(spark, n).count() == 0 and "period" in res.read(spark, n).columns for n in close.OUTPUTS)


def test_lost_lines_do_not_balance(spark):
    c = close.cz.classify_tables(fixtures.tables(spark), fixtures.CONFIG)
    assert all(r.balanced for r in conservation_check(c).collect())
    lost = close.cz.Classification(**{**c.__dict__, "classified": c.classified.where("route_rank != 4")})
    assert not all(r.balanced for r in conservation_check(lost).collect())


def test_replaced_periods_lose_their_old_rows(spark, scratch):
    may, june = datetime.date(2026, 5, 1), datetime.date(2026, 6, 1)
    schema = "period date, code string"
    close.replace_periods(spark.createDataFrame([(may, "01"), (june, ""), (None, None)], schema),
                          spark.createDataFrame([(may,), (june,), (None,)], "period date"), scratch, "t")
    # June has no row any more; May isn't part of the second run.
    got = close.replace_periods(spark.createDataFrame([], schema), spark.createDataFrame([(june,)], "period date"), scratch, "t")
    assert sorted(map(tuple, got.select("period", "code").collect()), key=str) == sorted([(may, "01"), (None, None)], key=str)


def test_entry_balance_flags_dropped_and_multiplied_lines(spark):
    schema = "period date, entry_id long, row_no long, amount decimal(18,2)"
    ledger = spark.createDataFrame([(None, 1, 1, Decimal(5)), (None, 1, 2, Decimal(-5)), (None, 2, 3, None), (None, None, 4, Decimal(7))], schema)
    classified = spark.createDataFrame([(None, 1, 1, Decimal(5)), (None, 1, 1, Decimal(5)), (None, 2, 3, None), (None, None, 4, Decimal(7))], schema)
    got = {r.entry_id: tuple(r)[2:] for r in entry_balance_report(ledger, classified).collect()}
    assert got == {
        1: (2, 2, Decimal(0), Decimal(10), 1, 1, True),
        2: (1, 1, Decimal(0), Decimal(0), 0, 0, False),
        None: (1, 1, Decimal(7), Decimal(7), 0, 0, False),
    }


def test_outputs_without_folders_are_written_where_their_rows_are(spark, scratch):
    res = close.CloseResult(scratch, 1)
    rows = spark.range(0, 30, 1, 3).withColumn("period", F.lit(fixtures.PERIOD))
    res.write(rows, "plain")
    res.write(rows, "folders", ("period",))
    spans = lambda name: sorted(
        (r.a, r.b) for r in res.written(spark, name).groupBy(F.input_file_name()).agg(F.min("id").alias("a"), F.max("id").alias("b")).collect()
    )
    assert spans("plain") == [(0, 9), (10, 19), (20, 29)]
    assert spans("folders") == [(0, 29)]


def test_reruns_read_only_the_current_run(spark, scratch):
    t = fixtures.tables(spark)
    runs = [close.run_close(spark, t, scratch, fixtures.CONFIG) for _ in range(3)]
    audit = runs[2].read(spark, "audit")
    assert {f.split("run=")[1].split("/")[0] for f in audit.inputFiles()} == {str(runs[2].run)}
    assert runs[2].replaced(spark) == [r.run for r in runs[:2]]


def test_months_without_all_workbooks_are_named(spark, scratch):
    files = spark.createDataFrame([("a", "depara_custo", fixtures.PERIOD, b"")], "file_path string, role string, period date, content binary")
    close_workbooks(files, fixtures.tables(spark).group_overrides, scratch, fixtures.CONFIG)
    (month,) = spark.read.parquet(f"{scratch}/incomplete").collect()
    assert month.month == fixtures.PERIOD and set(month.missing) == {"estrutura_contas", "classe_valor_conta", "base_fechamento"}
    assert spark.read.parquet(f"{scratch}/upload").count() == 0
