"""Plan shape of the core jobs: pruned scans, no Cartesian products, top-k pruned early."""

import pytest

from stockwave.operators import cascade, stock
from stockwave.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables(spark, sf001):
    return {n: read_table(spark, sf001, n) for n in
            ["stock_readings", "stock_positions", "tweet_authors", "retweets", "tweet_users", "tweet_texts"]}


def test_current_stock_plan(tables):
    plan = _plan(stock.current_stock(tables["stock_readings"], tables["stock_positions"]))
    assert "WindowGroupLimit" in plan
    assert "received_at" not in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython"):
        assert bad not in plan


def test_leaderboard_plan(tables):
    board = cascade.leaderboard(cascade.retweet_counts(tables["tweet_authors"], tables["retweets"]),
                                tables["tweet_users"], tables["tweet_texts"])
    plan = _plan(board)
    assert "WindowGroupLimit" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython"):
        assert bad not in plan


def test_scans_read_only_needed_columns(tables):
    df = stock.amount_stats(tables["stock_readings"], tables["stock_positions"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan


def test_statistics_aggregate_before_joining(tables):
    plan = _plan(stock.amount_stats(tables["stock_readings"], tables["stock_positions"]))
    join_at = min(plan.find("BroadcastHashJoin") if "BroadcastHashJoin" in plan else len(plan),
                  plan.find("SortMergeJoin") if "SortMergeJoin" in plan else len(plan))
    below = plan[join_at:]
    assert "HashAggregate" in below  # readings are aggregated per position under the join


def test_wave_counts_join_only_aggregated_sides(tables):
    plan = _plan(cascade.retweet_counts(tables["tweet_authors"], tables["retweets"]))
    for line in plan.splitlines():
        if "Join" in line:
            assert "Inner" in line or "LeftOuter" in line
    assert plan.count("HashAggregate") >= 6


def test_command_line_runner(spark, sf001, capsys):
    from stockwave.__main__ import main
    main(["inventory.latest_event_time", sf001, "--show", "3"])
    assert "position_id" in capsys.readouterr().out
