"""Streaming jobs run as a backfill over the stored tables.

Each job splits the stored table by arrival time (``received_at``), runs its
streaming queries after every arrival interval, stops them at the end of input
and returns the result table.  Checkpoints and outputs live in a run folder
under the shared work folder.  A job called again with its ``run_dir`` resumes where
it was stopped and takes in the rows that the table has gained since.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockwave.session import new_run_path
from stockwave.sources.tables import read_table
from stockwave.streaming import retweets as rts
from stockwave.streaming import stock as sts
from stockwave.streaming.replay import Backfill, drive, stop_all

INTERVAL = dt.timedelta(days=7)


def _backfill(spark: SparkSession, data_dir: str, table: str, name: str, run_dir: str | None) -> tuple[Backfill, str]:
    root = run_dir or new_run_path(spark, name)
    return Backfill(read_table(spark, data_dir, table), "received_at", root, INTERVAL), root


def run_windows(backfill: Backfill, start: Callable[[], list], close: Callable, allowance: dt.timedelta) -> None:
    """Drive a windowed stream, closing windows as soon as no row within the allowance can still arrive.

    Windows that are still open at the end of input stay open for the next
    call; the job's result shows them as they stand.
    """
    def clock(i: int) -> dt.datetime | None:
        return backfill.end(i) - allowance if i >= 0 else None

    stop_all(drive(backfill, start, after=lambda i: close(i, clock(i - 1), clock(i))))


def retweet_stream_counts_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running retweets, distinct retweeters and first/last retweet time per message, as a stream."""
    bf, root = _backfill(spark, data_dir, "retweets", "retweet_stream_counts", run_dir)
    stop_all(drive(bf, lambda: rts.start_retweet_stream_counts(spark, bf.landing, root)))
    return rts.read_retweet_stream_counts(spark, root)


def retweet_stream_dedup_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Redelivered retweet rows removed as they arrive; each distinct row written once."""
    bf, root = _backfill(spark, data_dir, "retweets", "retweet_stream_dedup", run_dir)
    stop_all(drive(bf, lambda: rts.start_retweet_stream_dedup(spark, bf.landing, root)))
    return rts.read_retweet_stream_dedup(spark, root)


def first_wave_stream_counts_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """First-wave retweet counts per author and message as retweets arrive."""
    bf, root = _backfill(spark, data_dir, "retweets", "first_wave_stream_counts", run_dir)
    authors = read_table(spark, data_dir, "tweet_authors")
    stop_all(drive(bf, lambda: rts.start_first_wave_stream_counts(spark, bf.landing, root, authors)))
    return rts.read_first_wave_stream_counts(spark, root)


def trending_messages_stream_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly retweets per message over retweet time, allowing rows 30 minutes late."""
    bf, root = _backfill(spark, data_dir, "retweets", "trending_messages_stream", run_dir)
    run_windows(bf, lambda: rts.start_trending_messages_stream(spark, bf.landing, root),
                lambda *at: rts.close_trending_windows(spark, root, *at), dt.timedelta(minutes=30))
    return rts.read_trending_messages_stream(spark, root, bf.end() - dt.timedelta(minutes=30))


def stock_stream_current_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Current stock per position (latest time, amounts at it, readings) as readings arrive."""
    bf, root = _backfill(spark, data_dir, "stock_readings", "stock_stream_current", run_dir)
    stop_all(drive(bf, lambda: sts.start_stock_stream_current(spark, bf.landing, root)))
    return sts.read_stock_stream_current(spark, root)


def stock_stream_window_stats_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly readings, min and max per warehouse and product, allowing readings an hour late."""
    bf, root = _backfill(spark, data_dir, "stock_readings", "stock_stream_window_stats", run_dir)
    positions = read_table(spark, data_dir, "stock_positions")
    run_windows(bf, lambda: sts.start_stock_stream_window_stats(spark, bf.landing, root, positions),
                lambda *at: sts.close_stock_windows(spark, root, *at), dt.timedelta(hours=1))
    return sts.read_stock_stream_window_stats(spark, root, bf.end() - dt.timedelta(hours=1))


RETWEET_STREAM_COUNTS_SQL = """
SELECT message_id, COUNT(*) AS retweets, COUNT(DISTINCT subscriber_id) AS retweeters,
       MIN(retweeted_at) AS first_retweeted_at, MAX(retweeted_at) AS last_retweeted_at
FROM retweets GROUP BY message_id
"""

RETWEET_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM retweets"

FIRST_WAVE_STREAM_COUNTS_SQL = """
SELECT r.user_id, r.message_id, COUNT(r.subscriber_id) AS number_retweets
FROM retweets r JOIN tweet_authors a ON r.user_id = a.author_id AND r.message_id = a.message_id
GROUP BY r.user_id, r.message_id
"""

STOCK_STREAM_CURRENT_SQL = """
WITH t AS (
  SELECT position_id, MAX(event_time) AS latest_event_time, COUNT(*) AS readings
  FROM stock_readings WHERE position_id IS NOT NULL GROUP BY position_id
)
SELECT t.position_id, t.latest_event_time,
       (SELECT list_sort(list(r.amount), 'ASC', 'NULLS LAST') FROM stock_readings r
        WHERE r.position_id = t.position_id
          AND (r.event_time = t.latest_event_time OR t.latest_event_time IS NULL)) AS amounts,
       t.readings
FROM t
"""
