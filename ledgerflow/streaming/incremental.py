"""Incremental close: classify ledger lines as they arrive on a stream.

A line's route doesn't depend on other lines, except that equal collection lines count
once. So each micro-batch (``foreachBatch``) classifies only its own lines and writes,
under its batch id,

- ``totals``: lines and money of all routes but collections, by period;
- ``collections``: its collection lines, each once;
- ``files``: the files that it read.

The audit adds up the totals and merges the collection lines of all batches, so the cost
of a batch follows its size and not that of its periods. A batch replayed after a failure
overwrites what it wrote before, and the stream's checkpoint makes restarts resume from
the last committed offset. Rule tables and predictions are static inputs.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.config import DEFAULT_CONFIG, CloseConfig
from ledgerflow.operators import cascade as cz
from ledgerflow.operators import reports as rp
from ledgerflow.sources.tables import LedgerTables

# What tells one version of a file from the next.
FILE = ["_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size"]


def ledger_stream(spark: SparkSession, folder: str, glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Ledger files landing in ``folder`` as a stream with the declared schema, each line
    with the ``file`` that it came from."""
    reader = spark.readStream.schema(schemas.LEDGER)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder).select("*", F.struct(*FILE).alias("file"))


def close_batch(rules: LedgerTables, state: str, cfg: CloseConfig = DEFAULT_CONFIG):
    """The ``foreachBatch`` function of the incremental close."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write = lambda df, name: df.write.mode("overwrite").parquet(os.path.join(state, name, f"batch={batch_id}"))
        lines = schemas.conform(batch, schemas.LEDGER)
        c = cz.classify(lines, rules.chart, rules.cost_map, rules.group_overrides, rules.class_accounts,
                        rules.class_policy, rules.predictions, cfg, persist_level=StorageLevel.MEMORY_AND_DISK)
        collection = F.col("route_rank") == cfg.collection.rank
        try:
            write(rp.audit_by_route(c.classified.where(~collection), cfg), "totals")
            write(cz.collapse_repeats(c.overridden, cz.COLLECTION_KEY), "collections")
            write(batch.select("file.*").distinct(), "files")
        finally:
            cz.release(c)

    return run


def start_incremental_close(stream: DataFrame, rules: LedgerTables, state: str,
                            cfg: CloseConfig = DEFAULT_CONFIG, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start the incremental close; progress is committed under ``<state>/checkpoint``."""
    writer = stream.writeStream.foreachBatch(close_batch(rules, state, cfg)).option(
        "checkpointLocation", os.path.join(state, "checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def incremental_audit(spark: SparkSession, state: str, cfg: CloseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The audit rows of all lines that the incremental close has committed so far."""
    totals = spark.read.parquet(os.path.join(state, "totals"))
    collections = cz.collapse_repeats(spark.read.parquet(os.path.join(state, "collections")), cz.COLLECTION_KEY)
    merged = rp.audit_by_route(collections.withColumn("route", F.lit(cfg.collection.label)), cfg)
    both = totals.select(*merged.columns).unionByName(merged).groupBy("period", "route")
    return both.agg(F.sum("rows").alias("rows"), rp.money_sum().alias("amount"))


def changed_files(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """Files that the incremental close has read and that are no longer in ``folder`` as they were."""
    present = spark.read.format("binaryFile").load(folder).select(*FILE)
    read = spark.read.parquet(os.path.join(state, "files"))
    return read.join(present, present.columns, "left_anti")
