"""Small tables with answers worked out by hand, each row there to test a rule."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockwave.operators import cascade, stock

from table_checks import assert_same_rows, rows_of_spark

POS = "position_id bigint, warehouse string, product string, event_time bigint"
AMT = "position_id bigint, amount decimal(18,2), event_time bigint"
RT = "user_id bigint, subscriber_id bigint, message_id bigint"


def _ts(df):
    return df.withColumn("event_time", F.timestamp_seconds("event_time"))


def _d(x):
    return None if x is None else Decimal(x)


@pytest.fixture
def plain_stock(spark):
    """One warehouse and product shared by two positions, one position with a single reading."""
    positions = spark.createDataFrame([(70, "north", "bolt", 10), (71, "north", "bolt", 20),
                                       (72, "south", "nut", 30)], POS)
    amounts = spark.createDataFrame([
        (70, _d("12.50"), 900), (70, _d("40.00"), 300),  # the latest reading is neither the last row nor the greatest
        (71, _d("0.00"), 600), (71, _d("3.50"), 599),    # a zero is a reading like any other
        (72, _d("8.25"), 5)], AMT)                       # a reading older than its registration counts
    return _ts(amounts), _ts(positions)


def test_current_stock_is_the_latest_reading(plain_stock):
    got = rows_of_spark(stock.current_stock(*plain_stock))
    assert_same_rows(got, [(70, "north", "bolt", 12.5), (71, "north", "bolt", 0.0), (72, "south", "nut", 8.25)])


def test_amount_stats_pool_positions_of_a_product(plain_stock):
    got = rows_of_spark(stock.amount_stats(*plain_stock))
    assert_same_rows(got, [("north", "bolt", 40.0, 0.0, 56.0 / 4), ("south", "nut", 8.25, 8.25, 8.25)])


@pytest.fixture
def edge_stock(spark):
    positions = spark.createDataFrame([(1, "A", "X", 1), (2, "A", "X", 1), (3, "A", "Y", 1), (4, "B", "X", 1),
                                       (5, "B", "Y", 1), (6, "B", "Z", 1)], POS)
    amounts = spark.createDataFrame([
        (1, _d("2.00"), 200), (1, _d("3.00"), 200), (1, _d("1.00"), 100), (2, _d("6.00"), 100),
        (2, _d("8.00"), None), (3, _d("4.00"), None), (3, _d("5.00"), None), (4, _d("7.00"), 100),
        (4, None, 200), (6, None, 100), (9, _d("9.00"), 100), (None, _d("1.50"), 100)], AMT)
    return _ts(amounts), _ts(positions)


def test_edge_current_stock(edge_stock):
    amounts, positions = edge_stock
    got = rows_of_spark(stock.current_stock(amounts, positions))
    assert_same_rows(got, [(1, "A", "X", 2.0), (1, "A", "X", 3.0), (2, "A", "X", 6.0), (3, "A", "Y", 4.0),
                           (3, "A", "Y", 5.0), (4, "B", "X", None), (6, "B", "Z", None)])


def test_edge_amount_stats(edge_stock):
    amounts, positions = edge_stock
    got = rows_of_spark(stock.amount_stats(amounts, positions))
    assert_same_rows(got, [("A", "X", 8.0, 1.0, 4.0), ("A", "Y", 5.0, 4.0, 4.5), ("B", "X", 7.0, 7.0, 7.0),
                           ("B", "Z", None, None, None)])


def test_latest_amount_keeps_null_id_group(edge_stock):
    amounts, _ = edge_stock
    got = rows_of_spark(stock.latest_amount(amounts))
    assert (None, 1.5) in got and (9, 9.0) in got


@pytest.fixture
def diamond(spark):
    """Message 900 goes from its author 50 by two ways to the same subscriber, and on from there."""
    users = spark.createDataFrame([(50, "Ada", "North"), (51, "Ben", "East"), (52, "Cleo", "West"), (60, "Dov", "South")],
                                  "user_id bigint, first_name string, last_name string")
    texts = spark.createDataFrame([(900, "first post"), (901, "second post")], "message_id bigint, text string")
    authors = spark.createDataFrame([(50, 900), (60, 901)], "author_id bigint, message_id bigint")
    edges = [(50, 51, 900), (50, 52, 900),                   # first wave
             (51, 53, 900), (52, 53, 900), (52, 54, 900),    # second wave, 53 reached twice
             (53, 55, 900),                                  # third wave: in neither count
             (51, 56, 901), (60, 51, 901)]                   # row order doesn't matter: 60 started message 901
    return users, texts, authors, spark.createDataFrame(edges, RT)


def test_leaderboard_counts_both_waves(diamond):
    users, texts, authors, retweets = diamond
    board = cascade.leaderboard(cascade.retweet_counts(authors, retweets), users, texts)
    assert rows_of_spark(board) == [
        ("FIRST", 50, "Ada", "North", "first post", 2), ("FIRST", 60, "Dov", "South", "second post", 1),
        ("SECOND", 52, "Cleo", "West", "first post", 2), ("SECOND", 51, "Ben", "East", "first post", 1),
        ("SECOND", 51, "Ben", "East", "second post", 1)]
    assert cascade.first_wave(authors, retweets).count() == 3
    assert cascade.second_wave(authors, retweets).count() == 4


@pytest.fixture
def edge_retweets(spark):
    users = spark.createDataFrame([(1, "F1", "L1"), (2, "F2", "L2")], "user_id bigint, first_name string, last_name string")
    texts = spark.createDataFrame([(10, "m10"), (30, "m30"), (40, "m40")], "message_id bigint, text string")
    authors = spark.createDataFrame([(1, 10), (2, 20), (1, 30), (2, 40)], "author_id bigint, message_id bigint")
    edges = [(1, 2, 10), (1, 2, 10), (1, 3, 10), (1, None, 10), (2, 1, 10), (2, 4, 10), (3, 5, 10),
             (2, 2, 20), (1, None, 30)]
    return users, texts, authors, spark.createDataFrame(edges, RT)


def test_edge_counts_and_board(edge_retweets):
    users, texts, authors, retweets = edge_retweets
    counts = cascade.retweet_counts(authors, retweets)
    assert_same_rows(rows_of_spark(counts), [("FIRST", 1, 10, 3), ("FIRST", 2, 20, 1), ("FIRST", 1, 30, 0),
                                             ("SECOND", 2, 10, 4), ("SECOND", 2, 20, 1), ("SECOND", 3, 10, 1)])
    board = rows_of_spark(cascade.leaderboard(counts, users, texts))
    assert board == [("FIRST", 1, "F1", "L1", "m10", 3), ("FIRST", 1, "F1", "L1", "m30", 0),
                     ("SECOND", 2, "F2", "L2", "m10", 4)]


def test_cut_before_lookup(spark):
    authors = spark.createDataFrame([(i, 100 + i) for i in range(1, 13)], "author_id bigint, message_id bigint")
    retweets = spark.createDataFrame([(i, 1000 + i, 100 + i) for i in range(1, 13)], RT)
    texts = spark.createDataFrame([(100 + i, f"t{i}") for i in range(1, 13)], "message_id bigint, text string")
    users = spark.createDataFrame([(i, f"F{i}", "L") for i in range(1, 13)], "user_id bigint, first_name string, last_name string")
    board = rows_of_spark(cascade.leaderboard(cascade.retweet_counts(authors, retweets), users, texts))
    assert [r[1] for r in board] == list(range(1, 11))
    without_1 = users.filter("user_id <> 1")
    board = rows_of_spark(cascade.leaderboard(cascade.retweet_counts(authors, retweets), without_1, texts))
    assert [r[1] for r in board] == list(range(2, 11))


def test_equal_texts_give_identical_rows(spark):
    authors = spark.createDataFrame([(1, 1), (1, 2)], "author_id bigint, message_id bigint")
    retweets = spark.createDataFrame([(1, 5, 1), (1, 6, 2)], RT)
    texts = spark.createDataFrame([(1, "same"), (2, "same")], "message_id bigint, text string")
    users = spark.createDataFrame([(1, "A", "B")], "user_id bigint, first_name string, last_name string")
    board = rows_of_spark(cascade.leaderboard(cascade.retweet_counts(authors, retweets), users, texts))
    assert board == [("FIRST", 1, "A", "B", "same", 1)] * 2


def test_empty_inputs_keep_schema(spark):
    amounts = spark.createDataFrame([], AMT).withColumn("event_time", F.timestamp_seconds("event_time"))
    positions = spark.createDataFrame([], POS).withColumn("event_time", F.timestamp_seconds("event_time"))
    out = stock.current_stock(amounts, positions)
    assert out.count() == 0 and out.columns == ["position_id", "warehouse", "product", "amount"]
    rt = spark.createDataFrame([], RT)
    au = spark.createDataFrame([], "author_id bigint, message_id bigint")
    assert cascade.retweet_counts(au, rt).count() == 0


def test_daily_close_prefers_largest_non_null_at_close(spark):
    rows = [(1, None, 3600), (1, _d("2.00"), 3600), (1, _d("1.00"), 3600), (1, _d("9.00"), 60),
            (2, None, 7200)]
    amounts = _ts(spark.createDataFrame(rows, AMT))
    got = rows_of_spark(stock.daily_closing_stock(amounts))
    assert_same_rows(got, [(1, dt.date(1970, 1, 1), 4, dt.datetime(1970, 1, 1, 1), 2.0),
                           (2, dt.date(1970, 1, 1), 1, dt.datetime(1970, 1, 1, 2), None)])
