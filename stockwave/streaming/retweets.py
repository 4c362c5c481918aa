"""Streaming jobs over retweets arriving in ``received_at`` order.

Each ``start_*`` function starts the job's streaming queries on a landing
folder, with checkpoints and outputs under ``root``; each ``read_*``
function returns the job's current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockwave.schemas import RETWEETS
from stockwave.session import path_exists
from stockwave.streaming.sinks import close_windows, partial_sink, read_partials, read_windows

RETWEET_COLUMNS = [f.name for f in RETWEETS.fields]


def retweet_stream(spark: SparkSession, landing: str) -> DataFrame:
    return spark.readStream.schema(RETWEETS).parquet(landing)


def _start(df_writer, root: str, name: str) -> StreamingQuery:
    return df_writer.option("checkpointLocation", f"{root}/checkpoints/{name}").start()


# --- running counts per message ----------------------------------------------

_TOTALS = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("rows", T.LongType()),
    T.StructField("first_at", T.TimestampType()), T.StructField("last_at", T.TimestampType())])
_NEW_PAIRS = T.StructType([T.StructField("message_id", T.LongType()), T.StructField("new_retweeters", T.LongType())])


def start_retweet_stream_counts(spark: SparkSession, landing: str, root: str) -> list[StreamingQuery]:
    """Running retweets, distinct retweeters and first/last time per message.

    Rows and times are per-batch partial aggregates (no state needed).  The
    distinct retweeters come from a second query that keeps only the first
    occurrence of each (message, subscriber) pair in Spark's state store and
    counts the new pairs per batch, so no set of subscribers is ever held.
    """
    stream = retweet_stream(spark, landing)
    totals = (stream.writeStream.foreachBatch(partial_sink(
        f"{root}/totals", lambda b: b.groupBy("message_id").agg(
            F.count(F.lit(1)).alias("rows"), F.min("retweeted_at").alias("first_at"),
            F.max("retweeted_at").alias("last_at")))))
    pairs = (stream.filter(F.col("subscriber_id").isNotNull())
             .select("message_id", "subscriber_id")
             .dropDuplicates(["message_id", "subscriber_id"])
             .writeStream.foreachBatch(partial_sink(
                 f"{root}/new_pairs", lambda b: b.groupBy("message_id").agg(
                     F.count(F.lit(1)).alias("new_retweeters")))))
    return [_start(totals, root, "totals"), _start(pairs, root, "pairs")]


def read_retweet_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    totals = (read_partials(spark, f"{root}/totals", _TOTALS).groupBy("message_id")
              .agg(F.sum("rows").alias("retweets"), F.min("first_at").alias("first_retweeted_at"),
                   F.max("last_at").alias("last_retweeted_at")))
    distinct = (read_partials(spark, f"{root}/new_pairs", _NEW_PAIRS).groupBy("message_id")
                .agg(F.sum("new_retweeters").alias("retweeters")))
    return (totals.join(distinct, "message_id", "left")
            .select("message_id", "retweets", F.coalesce("retweeters", F.lit(0)).cast("bigint").alias("retweeters"),
                    "first_retweeted_at", "last_retweeted_at"))


# --- de-duplication of redelivered rows --------------------------------------

def start_retweet_stream_dedup(spark: SparkSession, landing: str, root: str,
                               allowance: str = "1 hour") -> list[StreamingQuery]:
    """Write each distinct retweet row once to an append-only Parquet table.

    Copies share ``received_at``, the arrival time, so de-duplicating on all
    columns under a ``received_at`` watermark lets Spark drop the state of
    rows older than the allowance; the file sink commits each batch once.
    """
    deduped = (retweet_stream(spark, landing)
               .withWatermark("received_at", allowance)
               .dropDuplicates(RETWEET_COLUMNS))
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("path", f"{root}/edges"))
    return [_start(writer, root, "dedup")]


def read_retweet_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, f"{root}/edges"):
        return spark.createDataFrame([], RETWEETS)
    return spark.read.schema(RETWEETS).parquet(f"{root}/edges")


# --- first-wave counts as retweets arrive ------------------------------------

_FIRST = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("message_id", T.LongType()),
                       T.StructField("n", T.LongType())])


def start_first_wave_stream_counts(spark: SparkSession, landing: str, root: str,
                                   authors: DataFrame) -> list[StreamingQuery]:
    """First-wave counts per (author, message): arriving retweets joined to static authorship."""
    roots = authors.select(F.col("author_id").alias("user_id"), "message_id")
    matched = retweet_stream(spark, landing).join(roots, ["user_id", "message_id"], "inner")
    writer = matched.writeStream.foreachBatch(partial_sink(
        f"{root}/first_wave", lambda b: b.groupBy("user_id", "message_id").agg(
            F.count("subscriber_id").alias("n"))))
    return [_start(writer, root, "first_wave")]


def read_first_wave_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    return (read_partials(spark, f"{root}/first_wave", _FIRST).groupBy("user_id", "message_id")
            .agg(F.sum("n").cast("bigint").alias("number_retweets")))


# --- hourly trending counts with late-row allowance --------------------------

HOURLY_SCHEMA = "window_start timestamp, message_id bigint, retweets bigint"


def start_trending_messages_stream(spark: SparkSession, landing: str, root: str) -> list[StreamingQuery]:
    """Hourly retweets per message over retweet time, as counts per batch."""
    hour = F.window("retweeted_at", "1 hour")["start"].alias("window_start")
    writer = retweet_stream(spark, landing).writeStream.foreachBatch(partial_sink(
        f"{root}/hourly", lambda b: b.groupBy(hour, "message_id").agg(F.count(F.lit(1)).alias("retweets"))))
    return [_start(writer, root, "trending")]


def _hourly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "message_id").agg(F.sum("retweets").alias("retweets"))


def close_trending_windows(spark: SparkSession, root: str, step: int, since, until) -> None:
    """Append the windows that ended between the two times; see ``close_windows``."""
    close_windows(spark, f"{root}/hourly", f"{root}/closed", HOURLY_SCHEMA, _hourly_totals, step, since, until)


def read_trending_messages_stream(spark: SparkSession, root: str, clock) -> DataFrame:
    return read_windows(spark, f"{root}/hourly", f"{root}/closed", HOURLY_SCHEMA, _hourly_totals, clock)
