"""Incremental close job over a table folder: the ledger table is read as a
stream of arriving files and closed batch by batch."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.close import input_dir
from ledgerflow.sources.tables import load_tables, table_path
from ledgerflow.streaming.incremental import changed_files, incremental_audit, ledger_stream, start_incremental_close


def _found(read: Callable[[], int | bool]) -> int | bool:
    """What ``read`` finds in a table, 0 if it was never written."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def _state(spark: SparkSession, folder: str, files: str) -> str:
    """The state to go on with: a new one if a file that was read has since been replaced.

    A stream never reads a path twice, so a replaced ledger starts from nothing. The
    number of the current state is the number of rows in ``starts``.
    """
    starts = os.path.join(folder, "starts")
    number = _found(lambda: spark.read.parquet(starts).count())
    current = os.path.join(folder, f"state-{number}")
    if number and not _found(lambda: not changed_files(spark, files, current).isEmpty()):
        return current
    spark.range(1).write.mode("append").parquet(starts)
    return os.path.join(folder, f"state-{number + 1}")


def incremental_period_close(spark: SparkSession, root: str) -> DataFrame:
    """Close all ledger files that arrived under ``root`` since the last call, then
    return the committed audit rows per (period, route).

    The ledger may be one file or a folder of part files. Progress is kept for each
    input, so a call after a failure goes on where the last one ended. If a file was
    replaced or removed, all files are closed anew.
    """
    files = table_path(root, "ledger_entries") + "*"
    state = _state(spark, input_dir(spark, "incremental_close", root), files)
    q = start_incremental_close(ledger_stream(spark, files), load_tables(spark, root, with_registry=False), state)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return incremental_audit(spark, state)
