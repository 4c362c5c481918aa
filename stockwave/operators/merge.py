"""A stored latest-readings table kept current by merging arrival batches.

Readings arrive in batches split by ``received_at``.  After each batch the
table holds, per position (NULL ids one group), exactly the readings at the
greatest event time received so far, ties and repeats kept: an older
reading changes nothing, an equal time adds a row, a newer time replaces
the position's rows.  That is ``latest_rows(table UNION ALL batch)``.

Each closed batch's result is written as a new attempt folder of version
``v=<batch>``; Spark's ``_SUCCESS`` marker commits it.  A rerun finds the
last committed version and resumes with the next batch, so every batch is
applied exactly once; an attempt cut short by a failure has no marker, is
never read, and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockwave.operators.latest import latest_rows
from stockwave.schemas import AMOUNT, STOCK_READINGS
from stockwave.session import committed_folders, save_table
from stockwave.streaming.replay import interval_number, split_by_arrival

LATEST_SCHEMA = T.StructType([
    T.StructField("position_id", T.LongType()),
    T.StructField("amount", AMOUNT),
    T.StructField("event_time", T.TimestampType()),
])


def merge_latest(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The latest readings after merging ``batch`` into ``table``."""
    cols = ["position_id", "amount", "event_time"]
    return latest_rows(table.select(*cols).unionByName(batch.select(*cols)), "position_id")


class LatestReadingsTable:
    """Versioned storage of the latest-readings table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, interval: dt.timedelta = dt.timedelta(days=7)):
        self.spark = spark
        self.interval = interval
        self.root = root.rstrip("/")

    def version_path(self, k: int) -> str:
        return f"{self.root}/v={k}"

    def _committed(self, k: int) -> str | None:
        attempts = committed_folders(self.spark, f"{self.version_path(k)}/attempt=*")
        return attempts[0] if attempts else None

    def last_committed(self) -> int:
        k = -1
        while self._committed(k + 1):
            k += 1
        return k

    def read(self, k: int | None = None) -> DataFrame:
        k = self.last_committed() if k is None else k
        if k < 0:
            return self.spark.createDataFrame([], LATEST_SCHEMA)
        return self.spark.read.schema(LATEST_SCHEMA).parquet(self._committed(k))

    def apply(self, readings: DataFrame, stop_after: int | None = None) -> DataFrame:
        """Merge all readings after the last committed batch; returns the latest readings received so far.

        The new readings are split by arrival interval in one write.  Every
        interval but the newest is closed: its version is committed and never
        redone.  The newest one may still grow, so its merge is written beside
        the versions and the next call does it again from the last commit.
        ``stop_after`` ends the call once so many batches are committed.
        """
        done = self.last_committed()
        first = self.numbers()[-1] + 1 if done >= 0 else None
        number = interval_number("received_at", self.interval)
        new = readings if first is None else readings.filter(number >= first)
        run = f"{self.root}/run={uuid.uuid4().hex}"
        folder, numbers = f"{run}/rows", [r["_interval"] for r in split_by_arrival(new, "received_at", self.interval, run)]
        for n in numbers[:-1]:
            if stop_after is not None and done + 1 >= stop_after:
                return self.read()
            self._merge(folder, n).write.parquet(f"{self.version_path(done + 1)}/attempt={uuid.uuid4().hex}-{n}")
            done += 1
        if not numbers:
            return self.read()
        return save_table(self._merge(folder, numbers[-1]), "latest", f"{run}/open")

    def numbers(self) -> list[int]:
        """Arrival intervals of the committed versions."""
        return [int(self._committed(k).rsplit("-", 1)[1]) for k in range(self.last_committed() + 1)]

    def _merge(self, folder: str, number: int) -> DataFrame:
        batch = self.spark.read.schema(STOCK_READINGS).parquet(f"{folder}/_interval={number}")
        return merge_latest(self.read(), batch)
