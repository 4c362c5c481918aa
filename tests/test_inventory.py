"""Stock jobs against their SQL statements on the regular and the odd tables."""

import pytest

from stockwave.plans import inventory as inv

from table_checks import assert_matches_sql

CASES = [
    (inv.current_stock_job, inv.CURRENT_STOCK_SQL),
    (inv.latest_amount_job, inv.LATEST_AMOUNT_SQL),
    (inv.latest_event_time_job, inv.LATEST_EVENT_TIME_SQL),
    (inv.amount_history_job, inv.AMOUNT_HISTORY_SQL),
    (inv.amount_stats_job, inv.AMOUNT_STATS_SQL),
    (inv.max_amount_job, inv.MAX_AMOUNT_SQL),
    (inv.min_amount_job, inv.MIN_AMOUNT_SQL),
    (inv.avg_amount_job, inv.AVG_AMOUNT_SQL),
    (inv.stock_as_of_job, inv.STOCK_AS_OF_SQL),
    (inv.daily_closing_stock_job, inv.DAILY_CLOSING_STOCK_SQL),
    (inv.daily_amount_stats_job, inv.DAILY_AMOUNT_STATS_SQL),
    (inv.reading_deltas_job, inv.READING_DELTAS_SQL),
    (inv.warehouse_stock_rollup_job, inv.WAREHOUSE_STOCK_ROLLUP_SQL),
    (inv.orphan_readings_job, inv.ORPHAN_READINGS_SQL),
    (inv.positions_without_readings_job, inv.POSITIONS_WITHOUT_READINGS_SQL),
    (inv.conflicting_positions_job, inv.CONFLICTING_POSITIONS_SQL),
    (inv.latest_reading_ties_job, inv.LATEST_READING_TIES_SQL),
    (inv.stale_positions_job, inv.STALE_POSITIONS_SQL),
    (inv.out_of_stock_positions_job, inv.OUT_OF_STOCK_POSITIONS_SQL),
    (inv.reading_lateness_job, inv.READING_LATENESS_SQL),
    (inv.readings_compact_job, inv.READINGS_COMPACT_SQL),
    (inv.position_history_job, inv.POSITION_HISTORY_SQL),
    (inv.position_reading_gaps_job, inv.POSITION_READING_GAPS_SQL),
    (inv.warehouse_turnover_job, inv.WAREHOUSE_TURNOVER_SQL),
    (inv.stockout_periods_job, inv.STOCKOUT_PERIODS_SQL),
    (inv.readings_by_registration_job, inv.READINGS_BY_REGISTRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reading_outliers(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(inv.reading_outliers_job(spark, data_dir), data_dir, inv.READING_OUTLIERS_SQL, rel_tol=1e-6)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_products_within_bounds(spark, request, which):
    from table_checks import duck, rows_of_duck, rows_of_spark
    data_dir = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in rows_of_spark(inv.distinct_products_approx_job(spark, data_dir))}
    _, exact = rows_of_duck(duck(data_dir), inv.DISTINCT_PRODUCTS_EXACT_SQL)
    assert len(got) == len(exact)
    for w, n in exact:
        assert got[w] == n if n < 100 else abs(got[w] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_amount_quantiles_within_rank_bounds(spark, request, which):
    import math
    from collections import defaultdict
    from table_checks import duck, rows_of_spark
    data_dir = request.getfixturevalue(which)
    groups = defaultdict(list)
    for w, p, a in duck(data_dir).sql(
            "SELECT p.warehouse, p.product, CAST(r.amount AS DOUBLE) FROM stock_readings r "
            "JOIN stock_positions p ON r.position_id = p.position_id WHERE r.amount IS NOT NULL").fetchall():
        groups[(w, p)].append(a)
    got = rows_of_spark(inv.amount_quantiles_approx_job(spark, data_dir))
    assert len(got) == len(groups)
    for w, p, n, *qs in got:
        vals = sorted(groups[(w, p)])
        assert n == len(vals)
        for q, v in zip([0.5, 0.9, 0.99], qs):
            at_most = sum(1 for x in vals if x <= v)
            below = sum(1 for x in vals if x < v)
            # Ties: some value equal to v may take any rank from below+1 to at_most.
            assert below <= math.ceil((q + 0.01) * n) and at_most >= math.floor((q - 0.01) * n), \
                (w, p, q, v, below, at_most, n)


def test_merge_resumes_after_stop(spark, odd):
    from stockwave.operators.merge import LatestReadingsTable
    from stockwave.session import new_run_path
    from stockwave.sources.tables import read_table
    readings = read_table(spark, odd, "stock_readings")
    root = new_run_path(spark, "merge-test")
    LatestReadingsTable(spark, root).apply(readings, stop_after=3)
    again = LatestReadingsTable(spark, root)
    assert again.last_committed() == 2
    assert_matches_sql(again.apply(readings), odd, inv.CURRENT_STOCK_MERGE_SQL)
    assert_matches_sql(again.apply(readings), odd, inv.CURRENT_STOCK_MERGE_SQL)


def test_merge_takes_readings_that_arrive_later_in_the_same_week(spark):
    import datetime as dt
    from decimal import Decimal
    from stockwave.operators.merge import LatestReadingsTable
    from stockwave.session import new_run_path
    from table_checks import rows_of_spark
    monday = dt.datetime(2026, 3, 9, 8)
    row = lambda day, amount: (4, Decimal(amount), monday + dt.timedelta(days=day), monday + dt.timedelta(days=day))
    frame = lambda rows: spark.createDataFrame(
        rows, "position_id bigint, amount decimal(18,2), event_time timestamp, received_at timestamp")
    root = new_run_path(spark, "merge-week")
    first = [row(-9, "3.00"), row(0, "5.00")]
    assert [r[1] for r in rows_of_spark(LatestReadingsTable(spark, root).apply(frame(first)))] == [5.0]
    second = LatestReadingsTable(spark, root).apply(frame([*first, row(1, "6.00")]))
    assert [r[1] for r in rows_of_spark(second)] == [6.0]


def test_rollup_without_stock_has_its_total(spark):
    from stockwave.operators import stock
    from table_checks import rows_of_spark
    empty = spark.createDataFrame([], "position_id bigint, warehouse string, product string, amount decimal(18,2)")
    assert rows_of_spark(stock.warehouse_stock_rollup(empty)) == [("total", None, None, None, 0, 0)]


def test_an_empty_product_counts(spark):
    from stockwave.operators import stock
    from table_checks import rows_of_spark
    rows = spark.createDataFrame([("A", ""), ("A", "x"), ("A", None), ("B", None)], "warehouse string, product string")
    assert sorted(rows_of_spark(stock.distinct_products_approx(rows))) == [("A", 2), ("B", 0)]
