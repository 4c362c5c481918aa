"""Exactly-once table sinks for micro-batch results, without deleting anything.

``partial_sink`` writes each micro-batch's result into a fresh attempt
folder ``batch_id=N/attempt=<id>``; Spark's ``_SUCCESS`` marker commits it.
A batch that already has a committed attempt (the query stopped after
writing but before recording the batch) is not written again, and an
attempt cut short by a failure has no marker and is ignored by readers.
With the source offsets in the checkpoint, every batch id always covers the
same rows, so a restart neither loses nor double counts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.session import committed_folders, path_exists


def committed_attempts(spark: SparkSession, root: str, batch: str = "*") -> list[str]:
    """Committed attempt folders under ``root``, at most one per batch id."""
    chosen: dict[str, str] = {}
    for folder in committed_folders(spark, f"{root}/batch_id={batch}/attempt=*"):
        chosen.setdefault(folder.rsplit("/attempt=", 1)[0], folder)
    return sorted(chosen.values())


def partial_sink(root: str, transform: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if committed_attempts(spark, root, str(batch_id)):
            return
        transform(batch).write.mode("errorifexists").parquet(
            f"{root}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return write


def read_partials(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batch results of a partial sink (empty with ``schema`` before any)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    folders = committed_attempts(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def window_rows(spark: SparkSession, partials: str, schema, since: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    """Batch results of the hourly windows that end after ``since`` and not after ``until``."""
    ends = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    rows = read_partials(spark, partials, schema)
    if since is not None:
        rows = rows.filter(ends > F.lit(since))
    if until is not None:
        rows = rows.filter(ends <= F.lit(until))
    return rows


def close_windows(spark: SparkSession, partials: str, closed: str, schema, combine: Callable[[DataFrame], DataFrame],
                  step: int, since: dt.datetime | None, until: dt.datetime) -> None:
    """Append the final rows of hourly windows that ended from ``since`` up to ``until`` to the table at ``closed``.

    ``partials`` holds the stream's per-batch results by window_start, which
    ``combine`` adds up.  The bounds follow arrival times, not event times, so
    a row dated far ahead closes nothing.  A step that is committed is not
    repeated.
    """
    if committed_attempts(spark, closed, str(step)):
        return
    combine(window_rows(spark, partials, schema, since, until)).write.mode("errorifexists").parquet(
        f"{closed}/batch_id={step}/attempt={uuid.uuid4().hex}")


def read_windows(spark: SparkSession, partials: str, closed: str, schema, combine: Callable[[DataFrame], DataFrame],
                 clock: dt.datetime) -> DataFrame:
    """All closed windows, and those still open at ``clock`` as they stand."""
    still_open = combine(window_rows(spark, partials, schema, clock, None))
    return read_partials(spark, closed, schema).unionByName(still_open)
