"""Streaming jobs over stock readings arriving in ``received_at`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockwave.operators.latest import latest_rows
from stockwave.schemas import AMOUNT, STOCK_READINGS
from stockwave.streaming.sinks import close_windows, partial_sink, read_partials, read_windows


def reading_stream(spark: SparkSession, landing: str) -> DataFrame:
    return spark.readStream.schema(STOCK_READINGS).parquet(landing)


def _start(writer, root: str, name: str) -> StreamingQuery:
    return writer.option("checkpointLocation", f"{root}/checkpoints/{name}").start()


_LATEST = T.StructType([
    T.StructField("position_id", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("t", T.TimestampType()), T.StructField("amounts", T.ArrayType(AMOUNT))])


def _latest_partial(batch: DataFrame) -> DataFrame:
    """Per position in one batch: readings, latest time and the amounts at it."""
    valid = batch.filter(F.col("position_id").isNotNull())
    counts = valid.groupBy("position_id").agg(F.count(F.lit(1)).alias("n"))
    latest = (latest_rows(valid.select("position_id", "event_time", "amount"), "position_id")
              .groupBy("position_id").agg(F.max("event_time").alias("t"),
                                           # wrapping keeps NULL amounts, which collect_list skips
                                           F.flatten(F.collect_list(F.array("amount"))).alias("amounts")))
    return counts.join(latest, "position_id", "inner")


def start_stock_stream_current(spark: SparkSession, landing: str, root: str) -> list[StreamingQuery]:
    """Current stock per position as readings arrive, kept as per-batch partial states.

    Each batch contributes its readings count, latest time and the amounts at
    that time; the reader merges the partials (latest time wins, amounts at
    equal times are pooled), which is the same as processing all rows at once.
    """
    writer = reading_stream(spark, landing).writeStream.foreachBatch(
        partial_sink(f"{root}/latest", _latest_partial))
    return [_start(writer, root, "latest")]


def read_stock_stream_current(spark: SparkSession, root: str) -> DataFrame:
    parts = read_partials(spark, f"{root}/latest", _LATEST)
    best = Window.partitionBy("position_id")
    ranked = parts.withColumn("_best", F.max("t").over(best))
    at_latest = F.when(F.col("_best").isNull() | (F.col("t") == F.col("_best")), F.col("amounts"))
    merged = ranked.groupBy("position_id").agg(
        F.max("_best").alias("latest_event_time"),
        F.flatten(F.collect_list(at_latest)).alias("amounts"),
        F.sum("n").alias("readings"))
    return merged.select("position_id", "latest_event_time",
                         F.array_sort("amounts").alias("amounts"), "readings")


WINDOW_SCHEMA = ("warehouse string, product string, window_start timestamp, readings bigint, "
                 "min_amount decimal(18,2), max_amount decimal(18,2)")


def start_stock_stream_window_stats(spark: SparkSession, landing: str, root: str,
                                    positions: DataFrame) -> list[StreamingQuery]:
    """Hourly readings, min and max per warehouse and product over event time, as results per batch.

    Arriving readings join the static registry.
    """
    registry = positions.select("position_id", "warehouse", "product")
    hour = F.window("event_time", "1 hour")["start"].alias("window_start")
    joined = (reading_stream(spark, landing).filter(F.col("event_time").isNotNull() & F.col("amount").isNotNull())
              .join(registry, "position_id", "inner"))
    writer = joined.writeStream.foreachBatch(partial_sink(
        f"{root}/hourly", lambda b: b.groupBy("warehouse", "product", hour).agg(
            F.count(F.lit(1)).alias("readings"), F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"))))
    return [_start(writer, root, "window_stats")]


def _hourly_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("warehouse", "product", "window_start").agg(
        F.sum("readings").alias("readings"), F.min("min_amount").alias("min_amount"), F.max("max_amount").alias("max_amount"))


def close_stock_windows(spark: SparkSession, root: str, step: int, since, until) -> None:
    """Append the windows that ended between the two times; see ``close_windows``."""
    close_windows(spark, f"{root}/hourly", f"{root}/closed", WINDOW_SCHEMA, _hourly_stats, step, since, until)


def read_stock_stream_window_stats(spark: SparkSession, root: str, clock) -> DataFrame:
    return read_windows(spark, f"{root}/hourly", f"{root}/closed", WINDOW_SCHEMA, _hourly_stats, clock)
