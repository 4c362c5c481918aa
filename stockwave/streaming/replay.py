"""Backfill a streaming job from a stored table, in arrival order.

The streaming jobs read a landing folder with Spark's file source, as they
would when files arrive from a feed.  To run them over history, ``Backfill``
splits the stored rows by arrival interval in one write and then moves one
interval after the other into the landing folder, letting the running queries
process each before the next lands, so micro-batches see rows in arrival order.

A run folder keeps a record of what was delivered.  A job that is called again
on it goes on where it was stopped, then delivers the rows that the table has
gained since, so its result always covers the whole table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockwave.session import committed_folders, move_folder, path_exists

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def interval_number(arrival_col: str, interval: dt.timedelta):
    """Number of the interval, counted from 1970, in which a row arrived."""
    micros = interval // dt.timedelta(microseconds=1)
    return F.floor(F.unix_micros(F.col(arrival_col)) / F.lit(micros)).cast("int")


def split_by_arrival(df: DataFrame, arrival_col: str, interval: dt.timedelta, target: str) -> list[Row]:
    """Write ``df`` once, a folder for each arrival interval; returns their numbers, rows and last arrivals in order.

    The list is written beside the rows, after them, and completes the split.
    """
    spark = df.sparkSession
    rows = f"{target}/rows"
    df.withColumn("_interval", interval_number(arrival_col, interval)).write.partitionBy("_interval").parquet(rows)
    split = spark.read.schema(T.StructType([*df.schema, T.StructField("_interval", T.IntegerType())])).parquet(rows)
    (split.groupBy("_interval").agg(F.count(F.lit(1)).alias("rows"), F.unix_micros(F.max(arrival_col)).alias("last"))
     .coalesce(1).write.parquet(f"{target}/intervals"))
    return read_split(spark, target)


def read_split(spark: SparkSession, target: str) -> list[Row]:
    """What ``split_by_arrival`` returned for a folder: a row for each interval."""
    return sorted(spark.read.schema("_interval int, rows bigint, last bigint").parquet(f"{target}/intervals").collect())


class Backfill:
    """Deliver ``df`` into the landing folder under ``root`` interval by interval, ordered by ``arrival_col``.

    Steps are numbered over all calls on the run folder.  Each call adds a
    delivery with the rows that no earlier one had.
    """

    def __init__(self, df: DataFrame, arrival_col: str, root: str, interval: dt.timedelta = dt.timedelta(days=7)):
        self.spark, self.root = df.sparkSession, root
        self.folder = f"{root}/landing"
        self.landing = f"{self.folder}/*"
        # (folder of the delivery, its number, interval, rows, last arrival in microseconds) of each step
        self.steps: list[tuple[str, int, int, int, int]] = []
        self.deliveries = 0
        while done := committed_folders(self.spark, f"{root}/delivery={self.deliveries}/attempt=*/intervals"):
            self._add(done[0].rsplit("/", 1)[0])
        new = self._not_delivered(df, arrival_col, interval)
        if new is not None:
            target = f"{root}/delivery={self.deliveries}/attempt={uuid.uuid4().hex}"
            split_by_arrival(new, arrival_col, interval, target)
            self._add(target)

    @property
    def numbers(self) -> list[int]:
        """The arrival interval of each step."""
        return [step[2] for step in self.steps]

    def _add(self, target: str) -> None:
        self.steps += [(target, self.deliveries, r["_interval"], r["rows"], r["last"]) for r in read_split(self.spark, target)]
        self.deliveries += 1

    def _not_delivered(self, df: DataFrame, arrival_col: str, interval: dt.timedelta) -> DataFrame | None:
        """Rows of ``df`` that no delivery has, repeats counted; None if there are none.

        Only intervals whose number of rows has changed are compared row by row.
        """
        if not self.steps:
            return df
        number = interval_number(arrival_col, interval)
        now = {r[0]: r[1] for r in df.groupBy(number.alias("n")).count().collect()}
        grown = [n for n, rows in now.items() if rows != sum(s[3] for s in self.steps if s[2] == n)]
        if not grown:
            return None
        new = df.filter(number.isin(grown))
        known = [self._place(i) for i, s in enumerate(self.steps) if s[2] in grown]
        return new.exceptAll(self.spark.read.schema(df.schema).parquet(*known)) if known else new

    def _place(self, index: int) -> str:
        """Where the rows of a step are now."""
        target, number, interval, _, _ = self.steps[index]
        landed = f"{self.folder}/{number}-{interval}"
        return landed if path_exists(self.spark, landed) else f"{target}/rows/_interval={interval}"

    def land(self, index: int) -> None:
        """Move a step's rows into the landing folder unless they are there."""
        _, number, interval, _, _ = self.steps[index]
        place, target = self._place(index), f"{self.folder}/{number}-{interval}"
        if place != target:
            move_folder(self.spark, place, target)

    def end(self, index: int | None = None) -> dt.datetime:
        """The last arrival among the rows of the steps up to ``index``, or of all; 1970 if there are none."""
        steps = self.steps if index is None else self.steps[:index + 1]
        return EPOCH + dt.timedelta(microseconds=max((step[4] for step in steps), default=0))


def drive(backfill: Backfill, start_queries: Callable[[], list[StreamingQuery]], last: int | None = None,
          after: Callable[[int], None] | None = None) -> list[StreamingQuery]:
    """Land the intervals up to ``last`` and process each with the running queries, then call ``after`` with its index.

    Steps that landed in an earlier call are passed over quickly.  The
    landing folder must hold files before a file source can start, so the
    first interval is landed before the queries start.
    """
    last = len(backfill.steps) - 1 if last is None else last
    queries: list[StreamingQuery] = []
    for i in range(last + 1):
        backfill.land(i)
        if not queries:
            queries = start_queries()
        for q in queries:
            q.processAllAvailable()
        if after:
            after(i)
    return queries


def stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.stop()
