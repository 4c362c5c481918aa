"""Round trips through Avro and CSV, publication, and the raw feed parser."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from stockwave.plans import feed as fj
from stockwave.plans import publishing as pj
from stockwave.sources import avro
from stockwave.sources.feed import EPOCH_MAX, EPOCH_MIN

from table_checks import assert_matches_sql, duck, rows_of_spark

CASES = [
    (pj.avro_roundtrip_job, pj.AVRO_ROUNDTRIP_SQL),
    (pj.users_avro_roundtrip_job, pj.USERS_AVRO_ROUNDTRIP_SQL),
    (pj.publish_retweet_datasets_job, pj.PUBLISH_RETWEET_DATASETS_SQL),
    (pj.csv_roundtrip_job, pj.CSV_ROUNDTRIP_SQL),
    (pj.position_products_job, pj.POSITION_PRODUCTS_SQL),
    (pj.cascade_roots_job, pj.CASCADE_ROOTS_SQL),
    (pj.named_users_job, pj.NAMED_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_avro_keeps_types_and_refuses_existing_path(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "retweets.parquet"))
    path = tempfile.mkdtemp(prefix="avro-") + "/edges"
    back = pj.avro_roundtrip(df, path)
    assert back.schema == df.schema
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        avro.write_avro(df, path)


def test_publish_refuses_when_any_target_exists(spark, sf001):
    root = tempfile.mkdtemp(prefix="publish-")
    users = spark.read.parquet(os.path.join(sf001, "tweet_users.parquet"))
    texts = spark.read.parquet(os.path.join(sf001, "tweet_texts.parquet"))
    avro.write_avro(texts, f"{root}/tweet_texts")
    with pytest.raises(FileExistsError):
        avro.publish_datasets({"tweet_users": users, "tweet_texts": texts}, root)
    assert not os.path.exists(f"{root}/tweet_users")


def test_publish_blocked_by_named_check(spark, odd):
    tables = {n: spark.read.parquet(os.path.join(odd, f"{n}.parquet")) for n in pj.CASCADE_TABLES}
    root = tempfile.mkdtemp(prefix="gate-")
    with pytest.raises(pj.PublishBlocked):
        pj.publish_if_valid(tables, root, ["retweets_exact_repeats"])
    assert os.listdir(root) == []


# A plain-Python statement of the feed validity rule, to compare the parser with.
_INT = re.compile(r"-?[0-9]+")
_AMT = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")


def _valid(line: str):
    fields = [f.strip(" \t") for f in line.split(",")]
    if line.strip(" \t") == "" or len(fields) != 3:
        return None
    pid, amt, ts = fields
    if not _INT.fullmatch(pid) or not -2**63 <= int(pid) < 2**63:
        return None
    if not _AMT.fullmatch(amt) or len(amt.lstrip("-").split(".")[0]) > 16:
        return None
    if not _INT.fullmatch(ts) or not EPOCH_MIN <= int(ts) < EPOCH_MAX:
        return None
    return int(pid), float(amt), int(ts)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_split_matches_python_rule(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    lines = con.sql("SELECT feed_file, line_no, line FROM reading_feed WHERE line_no <> 1").fetchall()
    want_valid = {}
    want_bad = set()
    for f, n, line in lines:
        v = _valid(line)
        if v is None:
            want_bad.add((f, n))
        else:
            want_valid[(f, n)] = v
    valid = fj.stock_feed_ingest_job(spark, data_dir)
    got = {(r[0], r[1]): (r[2], float(r[3]), int(r[4].timestamp())) for r in valid.collect()}
    assert got == want_valid
    bad = fj.stock_feed_quarantine_job(spark, data_dir)
    rows = bad.collect()
    assert {(r[0], r[1]) for r in rows} == want_bad
    assert all(r[3] for r in rows)


def test_feed_odd_lines(spark):
    # Made-up feed lines covering each way a line can fail.
    rows = [("f.csv", 1, "positionId,amount,eventTime"),
            ("f.csv", 2, " 7 ,\t12.5 , 1700000000"),
            ("f.csv", 3, ""),
            ("f.csv", 4, "7,12.5"),
            ("f.csv", 5, "7,12.5,1700000000,"),
            ("f.csv", 6, "x7,12.5,1700000000"),
            ("f.csv", 7, '7,"12,5",1700000000'),
            ("f.csv", 8, "7,N/A,1700000000"),
            ("f.csv", 9, "7,12.555,1700000000"),
            ("f.csv", 10, "7,-3,1700000000000"),
            ("f.csv", 11, "7,3,2026-03-02T00:00:00Z"),
            ("f.csv", 12, "99999999999999999999,3,1700000000"),
            ("f.csv", 13, "-7,-0.01,946684800"),
            ("f.csv", 14, "7\r,3,1700000000"),
            ("f.csv", 15, "7,3\n,1700000000"),
            ("f.csv", 16, "7,3,1700000000\r")]
    feed = spark.createDataFrame(rows, "feed_file string, line_no bigint, line string")
    from stockwave.sources import feed as fd
    classified = {r["line_no"]: r["reason"] for r in fd.classify_feed(feed).collect()}
    assert 1 not in classified
    assert classified[2] is None and classified[13] is None
    assert all(classified[n] for n in range(3, 13))
    assert classified[3] == "empty_line"
    assert classified[4] == "field_count" and classified[5] == "field_count"
    assert classified[12] == "bad_position_id"


FEED_CASES = [
    (fj.stock_feed_ingest_job, fj.STOCK_FEED_INGEST_SQL),
    (fj.stock_feed_quarantine_job, fj.STOCK_FEED_QUARANTINE_SQL),
    (fj.feed_current_stock_job, fj.FEED_CURRENT_STOCK_SQL),
    (fj.feed_file_report_job, fj.FEED_FILE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", FEED_CASES, ids=[c[0].__name__ for c in FEED_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_csv_refuses_existing_folder_and_reads_declared_schema(spark, sf001):
    from stockwave.sources import csv as csv_io
    readings = spark.read.parquet(os.path.join(sf001, "stock_readings.parquet"))
    path = tempfile.mkdtemp(prefix="csv-") + "/readings"
    csv_io.write_readings_csv(readings, path)
    with pytest.raises(Exception):
        csv_io.write_readings_csv(readings, path)
    typed = csv_io.read_readings_csv(spark, path)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["bigint", "decimal(18,2)", "timestamp"]
    want = readings.select("position_id", "amount", "event_time")
    assert typed.exceptAll(want).count() == 0 and want.exceptAll(typed).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_leaderboard_from_published_avro(spark, request, which):
    from stockwave.plans import cascades as cj
    data_dir = request.getfixturevalue(which)
    tables = {n: spark.read.parquet(os.path.join(data_dir, f"{n}.parquet")) for n in pj.CASCADE_TABLES}
    root = tempfile.mkdtemp(prefix="published-") + "/sets"
    paths = avro.publish_datasets(tables, root)
    board = cj.leaderboard_from_datasets(spark, paths)
    from table_checks import duck, rows_of_duck
    _, want = rows_of_duck(duck(data_dir), cj.RETWEET_LEADERBOARD_SQL)
    assert rows_of_spark(board) == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stock_from_csv_files(spark, request, which):
    from stockwave.plans import inventory as inv
    from stockwave.sources import csv as csv_io
    data_dir = request.getfixturevalue(which)
    root = tempfile.mkdtemp(prefix="stock-csv-")
    csv_io.write_readings_csv(spark.read.parquet(os.path.join(data_dir, "stock_readings.parquet")), f"{root}/r")
    csv_io.write_positions_csv(spark.read.parquet(os.path.join(data_dir, "stock_positions.parquet")), f"{root}/p")
    from stockwave.plans.inventory import AMOUNT_STATS_SQL, CURRENT_STOCK_SQL
    assert_matches_sql(inv.current_stock_from_csv(spark, f"{root}/r", f"{root}/p"), data_dir, CURRENT_STOCK_SQL)
    assert_matches_sql(inv.amount_stats_from_csv(spark, f"{root}/r", f"{root}/p"), data_dir, AMOUNT_STATS_SQL)


def test_codes_survive_csv_files(spark):
    from stockwave.sources import csv as csv_io
    codes = ["", None, " a ", 'q"uo\\"te', "c,omma", "line\nbreak", "\\", '"']
    rows = [(i, c, codes[-i], None) for i, c in enumerate(codes, 1)]
    root = tempfile.mkdtemp(prefix="codes-csv-")
    frame = spark.createDataFrame(rows, "position_id bigint, warehouse string, product string, event_time timestamp")
    csv_io.write_positions_csv(frame, f"{root}/p")
    assert sorted(map(tuple, csv_io.read_positions_csv(spark, f"{root}/p").collect())) == rows


def test_stock_from_csv_tells_readings_within_a_second(spark, monkeypatch):
    from stockwave.plans import inventory as inv
    root = tempfile.mkdtemp(prefix="exact-csv-")
    times = [(1, "5.00", 1_700_000_000_250_000), (1, "6.00", 1_700_000_000_250_001), (2, "7.00", -1), (2, "8.00", 0), (3, "9.10", None)]
    readings = spark.createDataFrame(times, "position_id bigint, amount string, t bigint").select(
        "position_id", F.col("amount").cast("decimal(18,2)"), F.timestamp_micros("t").alias("event_time"))
    positions = readings.select("position_id", F.lit("w").alias("warehouse"), F.lit("p").alias("product"), "event_time").dropDuplicates(["position_id"])
    monkeypatch.setattr(inv, "_readings", lambda *_: readings)
    monkeypatch.setattr(inv, "_positions", lambda *_: positions)
    monkeypatch.setattr(inv, "new_run_path", lambda *_: root)
    got = inv.current_stock_from_csv_job(spark, "").collect()
    assert sorted((r.position_id, str(r.amount)) for r in got) == [(1, "6.00"), (2, "8.00"), (3, "9.10")]
    written = [r.value for r in spark.read.text(f"{root}/readings").collect()]
    assert {"positionId,amount,eventTime", "1,5.00,1700000000.25", "2,8.00,0", "3,9.10,"} <= set(written)
    from stockwave.sources import csv as csv_io
    for schema in (csv_io.READINGS_CSV, None):
        assert csv_io.read_readings_csv(spark, f"{root}/readings", schema).exceptAll(readings).count() == 0
