"""The monthly close and its ingest, sink and merge jobs.

``run_close`` is the whole job: classify once (the two branch results are
persisted), then derive and write every output from that one classification.
All outputs carry the period; rerunning a close replaces exactly the periods in
its input.
"""

from __future__ import annotations

import hashlib
import os
import time
from dataclasses import dataclass
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.config import DEFAULT_CONFIG, CloseConfig
from ledgerflow.operators import cascade as cz
from ledgerflow.operators import reports as rp
from ledgerflow.operators.scoring import AccountHistoryScorer, Scorer
from ledgerflow.session import checkpointed, new_run_dir, work_root
from ledgerflow.sinks.writers import audit_json, package_json, read_back, write_dataset, write_partitioned
from ledgerflow.sources.tables import LedgerTables, ledger_scan, load_tables, table_path

OUTPUTS = (
    "classified", "consolidated", "review_queue", "audit", "package_report", "exceptions_accounts",
    "exceptions_cost_centers", "stage_metrics",
)


@dataclass
class CloseResult:
    """The outputs under one root, and the run that wrote last.

    Every run writes tables of its own, ``<output>/run=<number>``, and ends by naming the
    periods it closed in ``periods``. A period's rows are those of its latest run, so a
    rerun replaces exactly its periods, solved exceptions vanish, and a run that fails
    changes nothing. Readers open the folders of current runs only. Those of ``replaced``
    runs are left for the caller to delete.
    """

    root: str
    run: int = 0

    def path(self, name: str) -> str:
        return os.path.join(self.root, name, f"run={self.run}")

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        """Write an output. Only folders take a shuffle, so that not every task has a file in each;
        for any other table it would move all rows once more."""
        rows = df.hint("rebalance", *partition_by) if partition_by else df
        rows.write.partitionBy(*partition_by).parquet(self.path(name))

    def finish(self, ledger: DataFrame) -> None:
        """Make this run the current one for the periods of its ledger."""
        ledger.select("period").distinct().write.parquet(self.path("periods"))

    def read(self, spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current rows of an output, all periods ever closed under the root. An output in
        folders by period needs its ``schema``, as it may have no rows at all."""
        current, _ = self._runs(spark)
        folder = os.path.join(self.root, name)
        reader = spark.read.option("basePath", folder)
        if schema is not None:
            reader = reader.schema(T.StructType([*schema.fields, T.StructField("run", T.LongType())]))
        rows = reader.parquet(*[os.path.join(folder, f"run={run}") for run in sorted({r for _, r in current} or {self.run})])
        # One pair for each month ever closed.
        latest = spark.createDataFrame(current, "_period date, _run long")
        mine = F.col("period").eqNullSafe(F.col("_period")) & (F.col("run") == F.col("_run"))
        return rows.join(F.broadcast(latest), mine, "left_semi").drop("run")

    def written(self, spark: SparkSession, name: str) -> DataFrame:
        """The rows of an output that this run wrote."""
        return spark.read.parquet(self.path(name))

    def replaced(self, spark: SparkSession) -> list[int]:
        """Runs of which no period is current any more; nothing reads their folders."""
        current, runs = self._runs(spark)
        return sorted(runs - {run for _, run in current})

    def _runs(self, spark: SparkSession) -> tuple[list[tuple[date | None, int]], set[int]]:
        """The latest run of each period, and all runs that closed a period."""
        closed = spark.read.parquet(os.path.join(self.root, "periods"))
        found = closed.groupBy("period").agg(F.max("run").cast("long"), F.collect_set("run")).collect()
        return [(period, run) for period, run, _ in found], {int(run) for *_, runs in found for run in runs}


def with_predictions(c: cz.Classification, predictions: DataFrame) -> cz.Classification:
    """A queue-only classification completed with predictions for its review rows,
    reusing its (possibly persisted) branch results."""
    cfg = c.cfg
    decided = cz.integrate_predictions(c.tiers, predictions, cfg)
    cols = c.collection_routed.drop("route").columns
    classified = c.collection_routed.drop("route").unionByName(decided.select(*cols)).withColumn(
        "route", cz.route_label(cfg)
    )
    return cz.Classification(**{**c.__dict__, "classified": classified})


def run_close(spark: SparkSession, tables: LedgerTables, out_root: str, cfg: CloseConfig = DEFAULT_CONFIG,
              mode: str = "predictions", scorer: Scorer | None = None) -> CloseResult:
    """Run the close and write every output under ``out_root``.

    ``mode``: ``"predictions"`` uses ``tables.predictions``; ``"queue_only"``
    classifies five routes and only queues review rows; ``"scorer"`` scores the
    review queue with ``scorer`` (default: ``AccountHistoryScorer`` fitted on the
    rule-classified lines) and integrates its predictions.

    The chart-joined lines are persisted while the close runs; the classified
    rows are written once (``classified``) and every
    report is derived from that table, so a lost executor costs at most a
    re-read, never a re-run of the cascade.
    """
    preds = tables.predictions if mode == "predictions" else None
    c = cz.classify_tables(tables, cfg, predictions=preds, persist_level=StorageLevel.MEMORY_AND_DISK)
    try:
        queue = rp.review_queue(c.review)
        if mode == "scorer":
            if scorer is None:
                scorer = AccountHistoryScorer(c.tiers.where(F.col("route_rank") != cfg.review.rank), tables.chart)
            c = with_predictions(c, scorer.score(rp.scorer_input(queue)))
        res = CloseResult(out_root, time.time_ns())
        keep = ("period", *cfg.scope_columns)
        res.write(c.classified, "classified")
        classified = spark.read.parquet(res.path("classified"))
        written = cz.Classification(**{**c.__dict__, "classified": classified})
        res.write(rp.consolidated_ledger(classified, cfg, keep=keep), "consolidated")
        res.write(queue, "review_queue")
        res.write(rp.audit_by_route(classified, cfg), "audit")
        res.write(rp.package_before_after(classified, tables.chart, cfg), "package_report")
        res.write(rp.unregistered_accounts(c.not_in_chart, cfg), "exceptions_accounts")
        res.write(rp.unregistered_cost_centers(tables.ledger, tables.cost_centers, cfg), "exceptions_cost_centers")
        res.write(rp.stage_metrics(written), "stage_metrics")
        res.finish(tables.ledger)
        return res
    finally:
        cz.release(c)


def input_dir(spark: SparkSession, job: str, root: str) -> str:
    """A job's lasting folder for one input, so that the outputs of two inputs never mix."""
    return os.path.join(work_root(spark), job, hashlib.sha256(root.encode()).hexdigest()[:16])


def _close(spark: SparkSession, root: str, job: str, mode: str) -> DataFrame:
    tables = load_tables(spark, root, with_predictions=mode == "predictions")
    res = run_close(spark, tables, input_dir(spark, job, root), mode=mode)
    return res.written(spark, "audit").select("period", "route", "rows", "amount")


def close_period(spark: SparkSession, root: str) -> DataFrame:
    """Whole close with supplied predictions; returns the audit read back."""
    return _close(spark, root, "close_period", "predictions")


def close_period_queue_only(spark: SparkSession, root: str) -> DataFrame:
    """Close without predictions: five routes classified, review lines only queued."""
    return _close(spark, root, "close_period_queue_only", "queue_only")


def close_period_with_scorer(spark: SparkSession, root: str) -> DataFrame:
    """Close whose review lines are scored by a model fitted on the rule-classified lines."""
    return _close(spark, root, "close_period_with_scorer", "scorer")


# ---------------------------------------------------------------- ingest


def ingest_ledger(spark: SparkSession, source: str, target: str, fmt: str = "parquet", **options: str) -> None:
    """Load landed ledger lines with the declared schema and write them
    partitioned by period; rewritten periods replace their old lines."""
    write_partitioned(ledger_scan(spark, source, fmt, **options), target, ("period",))


def ledger_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the ledger into a table by period and summarise it: lines, distinct entries, amount."""
    target = input_dir(spark, "ledger", root)
    ingest_ledger(spark, table_path(root, "ledger_entries"), target)
    df = read_back(spark, target, schemas.LEDGER)
    return df.groupBy("period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("entry_id").alias("entries"),
        rp.money_sum().alias("amount"),
    )


# ---------------------------------------------------------------- sinks and merges


def _classification(spark: SparkSession, root: str, shared: bool = False,
                    **kw) -> tuple[LedgerTables, cz.Classification]:
    """The tables and their classification; ``shared`` checkpoints the keyed
    lines first, for jobs that read the classification more than once."""
    t = load_tables(spark, root, **kw)
    return t, cz.classify_tables(t, DEFAULT_CONFIG, materialize=checkpointed if shared else None)


def upsert_by_period(df: DataFrame, table: str) -> None:
    """Merge a run into a cumulative table: the run's periods replace their rows."""
    write_partitioned(df, table, ("period",))


def upsert_consolidated(spark: SparkSession, root: str) -> DataFrame:
    """Apply one run's consolidated rows twice to an empty cumulative table."""
    table = os.path.join(new_run_dir(spark, "cumulative"), "consolidated")
    _, c = _classification(spark, root, shared=True)
    rows = rp.consolidated_ledger(c.classified, DEFAULT_CONFIG, keep=("period",))
    upsert_by_period(rows, table)
    upsert_by_period(rows, table)
    return read_back(spark, table, rows.schema).select("period", "erp_index", "destination_account", "amount", "account")


def replace_periods(rows: DataFrame, ledger: DataFrame, root: str, name: str) -> DataFrame:
    """Write rows in folders by period and return the whole table, read back.

    They replace what earlier runs wrote for the periods of ``ledger``, also for those
    without new rows; other periods stay.
    """
    res = CloseResult(root, time.time_ns())
    res.write(rows, name, ("period",))
    res.finish(ledger)
    return res.read(rows.sparkSession, name, rows.schema)


def review_queue_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the review queue by period and read it back."""
    t, c = _classification(spark, root, with_predictions=False)
    queue = replace_periods(rp.review_queue(c.review), t.ledger, input_dir(spark, "review_queue", root), "review_queue")
    return queue.select("entry_id", "account", "amount", "supplier_memo", "period")


def classified_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the classified ledger, with all its columns, by period and read it back."""
    t, c = _classification(spark, root)
    rows = c.classified.select(*t.ledger.columns, "management_account", "package", "route", "route_rank", "destination_account")
    return replace_periods(rows, t.ledger, input_dir(spark, "classified", root), "classified").select(*rows.columns)


def consolidated_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the consolidated ledger partitioned by period and read it back."""
    path = os.path.join(new_run_dir(spark, "consolidated"), "consolidated")
    _, c = _classification(spark, root, shared=True)
    rows = rp.consolidated_ledger(c.classified, DEFAULT_CONFIG, keep=("period",))
    write_partitioned(rows, path)
    return read_back(spark, path, rows.schema).select("period", "erp_index", "destination_account", "amount")


EXCEPTION_DATASETS = ("contas", "centros_de_custo")


def write_exceptions(accounts: DataFrame, cost_centers: DataFrame, root: str) -> None:
    """The two exception reports as two named datasets under one root, each with
    code, description, amount; an empty report still carries its schema."""
    cols = ["code", "description", "amount"]
    write_dataset(accounts.select(*cols), os.path.join(root, "contas"))
    write_dataset(cost_centers.select(*cols), os.path.join(root, "centros_de_custo"))


def exceptions_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write both exception reports and read back their union, naming the report."""
    out = new_run_dir(spark, "exceptions")
    t, c = _classification(spark, root, with_predictions=False)
    write_exceptions(
        rp.unregistered_accounts(c.not_in_chart, DEFAULT_CONFIG),
        rp.unregistered_cost_centers(t.ledger, t.cost_centers, DEFAULT_CONFIG),
        out,
    )
    parts = [
        read_back(spark, os.path.join(out, name)).select(F.lit(name).alias("report"), "code", "description",
                                                          "amount")
        for name in EXCEPTION_DATASETS
    ]
    return parts[0].unionByName(parts[1])


def report_json_sink(spark: SparkSession, root: str) -> DataFrame:
    """Audit and package rows of every period as JSON records, money as Brazilian text."""
    t, c = _classification(spark, root, shared=True)
    audit = audit_json(rp.audit_by_route(c.classified, DEFAULT_CONFIG))
    return audit.unionByName(package_json(rp.package_before_after(c.classified, t.chart, DEFAULT_CONFIG)))
