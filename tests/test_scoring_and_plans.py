"""Scorers return one row per entry id and fail whole; plans keep the cascade
narrow (broadcast joins, no Cartesian product) and compose without running jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import cascade as cz
from ledgerflow.operators import reports as rp
from ledgerflow.operators.scoring import SCORED_COLUMNS, AccountHistoryScorer, DecisionListScorer, PandasBatchScorer, held_out_accuracy, one_row_per_key
from ledgerflow.plans.classification import classify_ledger
from tests import fixtures


def queue(spark):
    rows = [("1", "A1", 10.0, "s_m"), ("1", "A2", -30.0, "s_n"), ("2", "A3", 5.0, "x"), (None, "A1", 1.0, "y")]
    return spark.createDataFrame(rows, "unique_key string, account_code string, amount double, supplier_memo string")


def test_one_row_per_key(spark):
    got = {r.unique_key: r.account_code for r in one_row_per_key(queue(spark)).collect()}
    assert got == {"1": "A2", "2": "A3"}


def test_pandas_scorer_one_row_per_key(spark):
    out = PandasBatchScorer(lambda b: b["account_code"].str.lower()).score(queue(spark))
    assert sorted(map(tuple, out.collect())) == [("1", "a2"), ("2", "a3")]


def test_scorer_failure_fails_the_job(spark):
    def broken(batch):
        raise RuntimeError("model unavailable")

    with pytest.raises(Exception, match="model unavailable"):
        PandasBatchScorer(broken).score(queue(spark)).collect()


def test_account_history_scorer_predicts_chart_accounts(spark):
    t = fixtures.tables(spark, with_predictions=False)
    c = cz.classify_tables(t, fixtures.CONFIG, predictions=None)
    history = c.tiers.where(F.col("route_rank") != fixtures.CONFIG.review.rank)
    scored = AccountHistoryScorer(history, t.chart).score(rp.scorer_input(rp.review_queue(c.review)))
    rows = scored.collect()
    assert len(rows) == len({r.entry_id for r in rows}) == 3
    chart = {r.account for r in t.chart.collect()}
    assert all(r.adjusted_account is None or r.adjusted_account in chart for r in rows)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_account_history_scorer_shuffles_no_column_that_it_does_not_read(spark):
    history = spark.createDataFrame([("A1", "B1")], "account string, destination_account string")
    asked = queue(spark).withColumn("cost_center_code", F.concat("account_code", F.lit("x")))
    scored = AccountHistoryScorer(history, spark.createDataFrame([("B1",)], "account string")).score(asked)
    assert "cost_center_code" not in physical_plan(scored)
    assert sorted(map(tuple, scored.collect())) == [("1", None), ("2", None)]


def test_cascade_plan_is_broadcast_joins_only(spark, tables_root):
    plan = physical_plan(classify_ledger(spark, tables_root))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 7


def test_composing_runs_no_job(spark):
    t = fixtures.tables(spark)
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    c = cz.classify_tables(t, fixtures.CONFIG)
    rp.consolidated_ledger(c.classified, fixtures.CONFIG)
    rp.package_before_after(c.classified, t.chart, fixtures.CONFIG)
    assert len(tracker.getJobIdsForGroup(None)) == before


def _exchanges_above(plan: str, marker: str) -> int:
    """Exchanges on the path from the first plan line containing ``marker`` up to
    the root of the tree text."""
    lines = plan.splitlines()
    i = next(n for n, line in enumerate(lines) if marker in line)

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :|+-"))

    count, level = 0, depth(lines[i])
    for line in reversed(lines[:i]):
        if depth(line) < level:
            level = depth(line)
            count += "Exchange" in line
    return count


def test_numbered_rows_are_shuffled_once(spark, tmp_path):
    from ledgerflow.operators.relational import occurrence_number

    path = str(tmp_path / "rows")
    spark.range(200).selectExpr(
        "id % 7 AS e", "id AS row", "CAST(id % 3 AS INT) AS rank", "CAST(id AS STRING) AS d"
    ).write.parquet(path)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = occurrence_number(spark.read.parquet(path), ["e"], "rank", "row", tie_break="d")
        plan = physical_plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    # The scan that carries every column (d included) feeds the numbering window
    # and then the join with the offsets: one shuffle on that path.
    assert _exchanges_above(plan, "ReadSchema: struct<e:bigint,row:bigint,rank:int,d:string>") == 1
    assert sorted(r.occurrence for r in df.where("e = 3").collect()) == list(range(29))


def test_held_out_rows_never_reach_the_scorer(spark):
    columns = "period date, entry_id long, class_name string, route_rank int, destination_account string, account string, amount decimal(18,2)"
    ranks = [(i, "C1", 4, "A1") for i in range(200)] + [(i, None, 2, f"A{i % 2}") for i in range(200, 400)] + [(i, "C3", 2, "A1") for i in range(400, 420)]
    # Both lines of an entry go to the same side; C3 has no line in review; a null id or destination is no known row.
    rows = [(None, i, c, r, d, d, None) for i, c, r, d in ranks for _ in range(2)]
    rows += [(None, 1, "C1", 6, "A1", "A1", None), (None, 2, None, 6, "A1", "A1", None), (None, None, "C1", 4, "A1", "A1", None), (None, 3, "C1", 4, None, "A1", None)]
    classified = spark.createDataFrame(rows, columns)
    for c in set(SCORED_COLUMNS) - set(classified.columns):
        classified = classified.withColumn(c, F.lit(None).cast("string"))
    seen = {}

    class Always:
        def score(self, asked):
            seen["asked"] = [r.unique_key for r in asked.collect()]
            assert not {"destination_account", "route", "route_rank"} & set(asked.columns)
            return asked.select(F.col("unique_key").alias("entry_id")).distinct().withColumn("adjusted_account", F.lit("A1"))

    def fit(known):
        seen["known"] = [str(r.entry_id) for r in known.collect()]
        return Always()

    got = {r.class_name: r for r in held_out_accuracy(classified, fit, fixtures.CONFIG).collect()}
    assert not set(seen["known"]) & set(seen["asked"])
    assert len(seen["known"]) + len(seen["asked"]) == 800 and 80 <= len(seen["asked"]) <= 240
    answers = {str(i): (c, d == "A1") for i, c, _, d in ranks}
    for name, r in got.items():
        mine = [answers[i][1] for i in seen["asked"] if answers[i][0] == name]
        assert (r.held_out, r.correct, r.accuracy) == (len(mine), sum(mine), sum(mine) / len(mine))
    assert set(got) == {"C1", None}


def test_the_surest_feature_decides(spark):
    columns = "class_code string, account string, shareholder_group string, supplier string, memo string, destination_account string"
    history = [("K1", f"A{i}", "Ops", "S", f"x-{i}", f"A{i}") for i in range(9)] + [("K1", "A1", "Fees", "S", "y-court costs", "A99")] * 3
    scorer = DecisionListScorer(spark.createDataFrame(history, columns))
    asked = [("1", "B7", "K1", "Ops", "S_n-new"), ("2", "B7", "K1", "Fees", "S_z-Court  costs"), ("3", "B7", "K2", "Other", "S"), (None, "B7", "K1", "Ops", "S")]
    asked = spark.createDataFrame(asked, "unique_key string, account_code string, class_code string, shareholder_group string, supplier_memo string")
    got = scorer.score(asked.withColumn("amount", F.lit(1))).collect()
    assert sorted(map(tuple, got)) == [("1", "B7"), ("2", "A99"), ("3", None)]
