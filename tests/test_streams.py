"""Streaming jobs: final results, late-row allowances, and restarts from checkpoints."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockwave.plans import streams as sj
from stockwave.session import new_run_path
from stockwave.sources.tables import read_table
from stockwave.streaming import retweets as rts
from stockwave.streaming import stock as sts
from stockwave.streaming.replay import Backfill, drive, stop_all

from table_checks import assert_matches_sql, assert_same_rows, duck, rows_of_duck, rows_of_spark

EXACT = [
    (sj.retweet_stream_counts_job, sj.RETWEET_STREAM_COUNTS_SQL),
    (sj.retweet_stream_dedup_job, sj.RETWEET_STREAM_DEDUP_SQL),
    (sj.first_wave_stream_counts_job, sj.FIRST_WAVE_STREAM_COUNTS_SQL),
    (sj.stock_stream_current_job, sj.STOCK_STREAM_CURRENT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_stream_final_result(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def check_trending(rows, data_dir):
    """Every row within the allowance is counted; later ones may be."""
    got = {(r[0], r[1]): r[2] for r in rows}
    assert len(got) == len(rows)
    con = duck(data_dir)
    rows = con.sql("""
        SELECT timezone('UTC', date_trunc('hour', timezone('UTC', retweeted_at))) AS w, message_id,
               COUNT(*) FILTER (WHERE received_at <= retweeted_at + INTERVAL 30 MINUTE) AS on_time,
               COUNT(*) AS all_rows
        FROM retweets GROUP BY 1, 2""").fetchall()
    want = {(w.replace(tzinfo=None) if w.tzinfo is None else w.astimezone(dt.timezone.utc).replace(tzinfo=None), m):
            (a, b) for w, m, a, b in rows}
    for key, (on_time, all_rows) in want.items():
        if on_time > 0:
            assert key in got, key
        if key in got:
            assert on_time <= got[key] <= all_rows, (key, got[key], on_time, all_rows)
    assert set(got) <= set(want)


def check_window_stats(got, data_dir):
    """Every reading within the allowance is counted; later ones may be."""
    con = duck(data_dir)
    rows = con.sql("""
        SELECT p.warehouse, p.product,
               timezone('UTC', date_trunc('hour', timezone('UTC', r.event_time))) AS w,
               COUNT(*) FILTER (WHERE r.received_at <= r.event_time + INTERVAL 1 HOUR) AS on_time,
               COUNT(*) AS all_rows, MIN(r.amount) AS mn, MAX(r.amount) AS mx
        FROM stock_readings r JOIN stock_positions p ON r.position_id = p.position_id
        WHERE r.event_time IS NOT NULL AND r.amount IS NOT NULL GROUP BY 1, 2, 3""").fetchall()
    want = {(w_, p_, t.astimezone(dt.timezone.utc).replace(tzinfo=None)): (a, b, mn, mx)
            for w_, p_, t, a, b, mn, mx in rows}
    seen = set()
    for w_, p_, t, n, mn, mx in got:
        key = (w_, p_, t)
        assert key not in seen
        seen.add(key)
        on_time, all_rows, lo, hi = want[key]
        assert on_time <= n <= all_rows
        assert float(lo) <= mn and mx <= float(hi)
    for key, (on_time, *_rest) in want.items():
        if on_time > 0:
            assert key in seen


WINDOWED = [(sj.trending_messages_stream_job, check_trending), (sj.stock_stream_window_stats_job, check_window_stats)]


@pytest.mark.parametrize("job,check", WINDOWED, ids=[c[0].__name__ for c in WINDOWED])
def test_windows_within_allowance(spark, sf001, job, check):
    check(rows_of_spark(job(spark, sf001)), sf001)


def test_counts_survive_restart(spark, odd):
    """Stop the queries half way, start them again from the checkpoints, finish."""
    root = new_run_path(spark, "restart-test")
    bf = Backfill(read_table(spark, odd, "retweets"), "received_at", root)
    half = len(bf.numbers) // 2
    stop_all(drive(bf, lambda: rts.start_retweet_stream_counts(spark, bf.landing, root), half))
    stop_all(drive(bf, lambda: rts.start_retweet_stream_counts(spark, bf.landing, root)))
    assert_matches_sql(rts.read_retweet_stream_counts(spark, root), odd, sj.RETWEET_STREAM_COUNTS_SQL)


def test_dedup_survives_restart(spark, odd):
    root = new_run_path(spark, "restart-dedup")
    bf = Backfill(read_table(spark, odd, "retweets"), "received_at", root)
    half = len(bf.numbers) // 2
    stop_all(drive(bf, lambda: rts.start_retweet_stream_dedup(spark, bf.landing, root), half))
    stop_all(drive(bf, lambda: rts.start_retweet_stream_dedup(spark, bf.landing, root)))
    assert_matches_sql(rts.read_retweet_stream_dedup(spark, root), odd, sj.RETWEET_STREAM_DEDUP_SQL)


def test_stock_current_survives_restart(spark, odd):
    root = new_run_path(spark, "restart-stock")
    bf = Backfill(read_table(spark, odd, "stock_readings"), "received_at", root)
    half = len(bf.numbers) // 2
    stop_all(drive(bf, lambda: sts.start_stock_stream_current(spark, bf.landing, root), half))
    stop_all(drive(bf, lambda: sts.start_stock_stream_current(spark, bf.landing, root)))
    assert_matches_sql(sts.read_stock_stream_current(spark, root), odd, sj.STOCK_STREAM_CURRENT_SQL)


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_job_resumes_on_its_run_folder(spark, odd, job, sql, monkeypatch):
    """A job that stops after an interval landed, but before it was processed, goes on in the next call."""
    root = new_run_path(spark, "resumed-job")
    land = Backfill.land

    def failing(self, index):
        land(self, index)
        if index == 2:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(Backfill, "land", failing)
    with pytest.raises(RuntimeError):
        job(spark, odd, root)
    stop_all(spark.streams.active)
    monkeypatch.setattr(Backfill, "land", land)
    assert_matches_sql(job(spark, odd, root), odd, sql)
    assert_matches_sql(job(spark, odd, root), odd, sql)


ALL_JOBS = WINDOWED + [(job, lambda rows, data_dir, sql=sql: assert_same_rows(rows, rows_of_duck(duck(data_dir), sql)[1]))
                       for job, sql in EXACT]


@pytest.mark.parametrize("job,check", ALL_JOBS, ids=[c[0].__name__ for c in ALL_JOBS])
def test_later_rows_are_taken_in(spark, odd, job, check):
    """A job called again on its run folder, once its table has grown, gives the result for the whole table."""
    tables = {t: read_table(spark, odd, t) for t in ("retweets", "stock_readings", "stock_positions", "tweet_authors")}
    root, less = new_run_path(spark, "growing-run"), new_run_path(spark, "smaller-tables")
    for name, table in tables.items():
        if "received_at" in table.columns:
            middle = table.select(F.percentile(F.unix_micros("received_at"), 0.47)).first()[0]
            table = table.filter(F.unix_micros("received_at") <= middle)
        table.write.parquet(f"{less}/{name}.parquet")
    first = job(spark, less, root).count()
    again = rows_of_spark(job(spark, odd, root))
    assert first < len(again)
    check(again, odd)


def _retweets(spark, folder, rows):
    schema = "user_id bigint, subscriber_id bigint, message_id bigint, retweeted_at timestamp, received_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/retweets.parquet")


def test_row_with_a_wrong_clock_closes_nothing(spark):
    """One retweet dated two weeks ahead leaves the on-time rows after it counted; the rows are made up for the test."""
    folder = new_run_path(spark, "wrong-clock")
    day = dt.datetime(2026, 3, 3, 12, 5)
    later = [day + dt.timedelta(days=7 * i) for i in range(3)]
    rows = [(1, 2, 5, day + dt.timedelta(days=14), day)]
    rows += [(1, 3 + i, 5, t, t + dt.timedelta(minutes=i)) for t in later for i in range(3)]
    _retweets(spark, folder, rows)
    got = {(w, m): n for w, m, n in rows_of_spark(sj.trending_messages_stream_job(spark, folder))}
    assert got == {(t.replace(minute=0), 5): 3 + (t == later[2]) for t in later}


def test_windows_come_from_the_stream_alone(spark, odd, monkeypatch):
    """Without any batch result there is no window: nothing recounts the landed rows."""
    monkeypatch.setattr(rts, "partial_sink", lambda root, transform: lambda batch, number: None)
    assert sj.trending_messages_stream_job(spark, odd).count() == 0


def test_partial_sink_is_idempotent_and_ignores_cut_attempts(spark):
    from stockwave.streaming.sinks import committed_attempts, partial_sink, read_partials
    root = new_run_path(spark, "sink-test")
    batch = spark.createDataFrame([(1, 2), (1, 3)], "k bigint, v bigint")
    write = partial_sink(root, lambda b: b.groupBy("k").agg(F.sum("v").alias("v")))
    write(batch, 0)
    write(batch, 0)  # the same batch again, as after a restart
    assert len(committed_attempts(spark, root)) == 1
    # An attempt cut short by a failure: files but no commit marker.
    batch.write.parquet(f"{root}/batch_id=1/attempt=cut")
    os.remove(f"{root}/batch_id=1/attempt=cut/_SUCCESS".replace("file:", ""))
    got = read_partials(spark, root, "k bigint, v bigint").collect()
    assert [(r.k, r.v) for r in got] == [(1, 5)]


def test_first_wave_counts_survive_restart(spark, odd):
    root = new_run_path(spark, "restart-first-wave")
    authors = read_table(spark, odd, "tweet_authors")
    bf = Backfill(read_table(spark, odd, "retweets"), "received_at", root)
    half = len(bf.numbers) // 2
    stop_all(drive(bf, lambda: rts.start_first_wave_stream_counts(spark, bf.landing, root, authors), half))
    stop_all(drive(bf, lambda: rts.start_first_wave_stream_counts(spark, bf.landing, root, authors)))
    assert_matches_sql(rts.read_first_wave_stream_counts(spark, root), odd, sj.FIRST_WAVE_STREAM_COUNTS_SQL)
