"""Warehouse-stock jobs: each reads ``stock_readings`` / ``stock_positions``
from a data folder and returns its result.

Jobs whose result is a table others consume (current stock, statistics,
compacted history, versioned registry) write it under the work folder and
return the written table.  The ``*_SQL`` constants state each result in SQL
over the same tables; the tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockwave.operators import stock as ops
from stockwave.operators.merge import LatestReadingsTable
from stockwave.session import new_run_path, save_table
from stockwave.sources.csv import read_positions_csv, read_readings_csv, write_exact_readings_csv, write_positions_csv
from stockwave.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_readings")


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_positions")


def current_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current amount of every registered position, written as a table."""
    result = ops.current_stock(_readings(spark, data_dir), _positions(spark, data_dir))
    return save_table(result, "current_stock")


def latest_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_amount(_readings(spark, data_dir))


def latest_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_event_time(_readings(spark, data_dir))


def amount_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.amount_history(_readings(spark, data_dir), _positions(spark, data_dir))


def amount_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, min and mean amount per warehouse and product, written as a table."""
    result = ops.amount_stats(_readings(spark, data_dir), _positions(spark, data_dir))
    return save_table(result, "amount_stats")


def max_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest reading per warehouse and product over the whole history."""
    return ops.amount_stats(_readings(spark, data_dir), _positions(spark, data_dir)).select("warehouse", "product", "max_amount")


def min_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest reading per warehouse and product over the whole history."""
    return ops.amount_stats(_readings(spark, data_dir), _positions(spark, data_dir)).select("warehouse", "product", "min_amount")


def avg_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per warehouse and product over the whole history."""
    return ops.amount_stats(_readings(spark, data_dir), _positions(spark, data_dir)).select("warehouse", "product", "avg_amount")


DEFAULT_AS_OF = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)


def stock_as_of_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ops.stock_as_of(_readings(spark, data_dir), as_of)


def daily_closing_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_closing_stock(_readings(spark, data_dir))


def daily_amount_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_amount_stats(_readings(spark, data_dir), _positions(spark, data_dir))


def reading_deltas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reading_deltas(_readings(spark, data_dir))


def warehouse_stock_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    current = ops.current_stock(_readings(spark, data_dir), _positions(spark, data_dir))
    return ops.warehouse_stock_rollup(current)


def orphan_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orphan_readings(_readings(spark, data_dir), _positions(spark, data_dir))


def positions_without_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.positions_without_readings(_positions(spark, data_dir), _readings(spark, data_dir))


def conflicting_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.conflicting_positions(_positions(spark, data_dir))


def latest_reading_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_reading_ties(_readings(spark, data_dir))


def stale_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stale_positions(_positions(spark, data_dir), _readings(spark, data_dir))


def out_of_stock_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    current = ops.current_stock(_readings(spark, data_dir), _positions(spark, data_dir))
    return ops.out_of_stock_positions(current)


def reading_lateness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reading_lateness(_readings(spark, data_dir))


def amount_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.amount_quantiles_approx(_readings(spark, data_dir), _positions(spark, data_dir))


def distinct_products_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_products_approx(_positions(spark, data_dir))


def reading_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reading_outliers(_readings(spark, data_dir), _positions(spark, data_dir))


def readings_compact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted reading history, written as a table."""
    return save_table(ops.readings_compact(_readings(spark, data_dir)), "readings_compact")


def position_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned position registry, written as a table."""
    return save_table(ops.position_history(_positions(spark, data_dir)), "position_history")


def current_stock_merge_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Latest readings kept by merging weekly arrival batches into a stored table.

    Called again with the same ``run_dir``, it merges only what arrived since.
    """
    table = LatestReadingsTable(spark, run_dir or new_run_path(spark, "current_stock_merge"))
    return table.apply(_readings(spark, data_dir))


def position_reading_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.position_reading_gaps(_readings(spark, data_dir))


def warehouse_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse and UTC day: number of stock changes and total absolute change."""
    return ops.warehouse_turnover(_readings(spark, data_dir), _positions(spark, data_dir))


def stockout_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and for how long each position was out of stock."""
    return ops.stockout_periods(_readings(spark, data_dir))


def readings_by_registration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the warehouse and product that its position had at the time, written as a table."""
    result = ops.readings_by_registration(_readings(spark, data_dir), _positions(spark, data_dir))
    return save_table(result, "readings_by_registration")


def current_stock_from_csv(spark: SparkSession, readings_path: str, positions_path: str) -> DataFrame:
    """Current stock from CSV files of readings and positions (ids, amounts, epoch seconds)."""
    return ops.current_stock(read_readings_csv(spark, readings_path), read_positions_csv(spark, positions_path))


def amount_stats_from_csv(spark: SparkSession, readings_path: str, positions_path: str) -> DataFrame:
    """Max, min and mean amount per warehouse and product from CSV files."""
    return ops.amount_stats(read_readings_csv(spark, readings_path), read_positions_csv(spark, positions_path))


def current_stock_from_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock over CSV files of positions and readings, written from the stored tables first.

    The amount statistics of the same files are written beside them.
    """
    root = new_run_path(spark, "stock-csv")
    write_exact_readings_csv(_readings(spark, data_dir), f"{root}/readings")
    write_positions_csv(_positions(spark, data_dir), f"{root}/positions")
    save_table(amount_stats_from_csv(spark, f"{root}/readings", f"{root}/positions"), "amount_stats", f"{root}/stats")
    return current_stock_from_csv(spark, f"{root}/readings", f"{root}/positions")


# --- Results stated in SQL over the same tables -----------------------------

LATEST_EVENT_TIME_SQL = """
SELECT position_id, MAX(event_time) AS event_time FROM stock_readings GROUP BY position_id
"""

CURRENT_STOCK_MERGE_SQL = """
SELECT position_id, amount, event_time FROM stock_readings
QUALIFY RANK() OVER (PARTITION BY position_id ORDER BY event_time DESC NULLS LAST) = 1
"""

LATEST_AMOUNT_SQL = """
SELECT position_id, amount FROM stock_readings
QUALIFY RANK() OVER (PARTITION BY position_id ORDER BY event_time DESC NULLS LAST) = 1
"""

AMOUNT_HISTORY_SQL = """
SELECT r.position_id, p.warehouse, p.product, r.amount
FROM stock_readings r JOIN stock_positions p ON r.position_id = p.position_id
"""

CURRENT_STOCK_SQL = """
WITH latest AS (
  SELECT position_id, amount FROM stock_readings
  QUALIFY RANK() OVER (PARTITION BY position_id ORDER BY event_time DESC NULLS LAST) = 1
)
SELECT l.position_id, p.warehouse, p.product, l.amount
FROM latest l JOIN stock_positions p ON l.position_id = p.position_id
"""

AMOUNT_STATS_SQL = """
SELECT p.warehouse, p.product, MAX(r.amount) AS max_amount, MIN(r.amount) AS min_amount,
       CAST(SUM(r.amount) AS DOUBLE) / NULLIF(COUNT(r.amount), 0) AS avg_amount
FROM stock_readings r JOIN stock_positions p ON r.position_id = p.position_id
GROUP BY p.warehouse, p.product
"""

MAX_AMOUNT_SQL = f"SELECT warehouse, product, max_amount FROM ({AMOUNT_STATS_SQL})"
MIN_AMOUNT_SQL = f"SELECT warehouse, product, min_amount FROM ({AMOUNT_STATS_SQL})"
AVG_AMOUNT_SQL = f"SELECT warehouse, product, avg_amount FROM ({AMOUNT_STATS_SQL})"

STOCK_AS_OF_SQL = """
SELECT position_id, event_time, amount FROM stock_readings
WHERE position_id IS NOT NULL AND event_time <= TIMESTAMPTZ '2026-04-15 00:00:00+00'
QUALIFY RANK() OVER (PARTITION BY position_id ORDER BY event_time DESC) = 1
"""

DAILY_CLOSING_STOCK_SQL = """
WITH r AS (
  SELECT position_id, CAST(timezone('UTC', event_time) AS DATE) AS day, event_time, amount
  FROM stock_readings WHERE position_id IS NOT NULL AND event_time IS NOT NULL
), c AS (
  SELECT position_id, day, COUNT(*) AS readings, MAX(event_time) AS close_time FROM r GROUP BY 1, 2
)
SELECT c.position_id, c.day, c.readings, c.close_time,
       (SELECT MAX(r.amount) FROM r WHERE r.position_id = c.position_id AND r.event_time = c.close_time)
         AS closing_amount
FROM c
"""

DAILY_AMOUNT_STATS_SQL = """
SELECT p.warehouse, p.product, CAST(timezone('UTC', r.event_time) AS DATE) AS day,
       COUNT(*) AS readings, MIN(r.amount) AS min_amount, MAX(r.amount) AS max_amount,
       CAST(SUM(r.amount) AS DOUBLE) / NULLIF(COUNT(r.amount), 0) AS avg_amount
FROM stock_readings r JOIN stock_positions p ON r.position_id = p.position_id
WHERE r.event_time IS NOT NULL
GROUP BY 1, 2, 3
"""

READING_DELTAS_SQL = """
WITH pts AS (
  SELECT position_id, event_time, MAX(amount) AS amount FROM stock_readings
  WHERE position_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
)
SELECT position_id, event_time, amount,
       LAG(event_time) OVER w AS prev_event_time,
       CAST(amount - LAG(amount) OVER w AS DECIMAL(19, 2)) AS delta
FROM pts WINDOW w AS (PARTITION BY position_id ORDER BY event_time)
"""

WAREHOUSE_STOCK_ROLLUP_SQL = f"""
WITH cur AS ({CURRENT_STOCK_SQL})
SELECT 'product' AS level, warehouse, product, CAST(SUM(amount) AS DECIMAL(28, 2)) AS total_amount,
       COUNT(*) AS rows, COUNT(DISTINCT position_id) AS positions FROM cur GROUP BY warehouse, product
UNION ALL
SELECT 'warehouse', warehouse, NULL, CAST(SUM(amount) AS DECIMAL(28, 2)), COUNT(*),
       COUNT(DISTINCT position_id) FROM cur GROUP BY warehouse
UNION ALL
SELECT 'total', NULL, NULL, CAST(SUM(amount) AS DECIMAL(28, 2)), COUNT(*),
       COUNT(DISTINCT position_id) FROM cur
"""

ORPHAN_READINGS_SQL = """
SELECT position_id, amount, event_time, received_at, 'null_position' AS reason
FROM stock_readings WHERE position_id IS NULL
UNION ALL
SELECT position_id, amount, event_time, received_at, 'unknown_position'
FROM stock_readings r WHERE position_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stock_positions p WHERE p.position_id = r.position_id)
"""

POSITIONS_WITHOUT_READINGS_SQL = """
SELECT DISTINCT position_id, warehouse, product, event_time FROM stock_positions p
WHERE NOT EXISTS (SELECT 1 FROM stock_readings r WHERE r.position_id = p.position_id)
"""

CONFLICTING_POSITIONS_SQL = """
SELECT position_id, COUNT(DISTINCT (warehouse, product)) AS versions,
       MIN(event_time) AS first_registered, MAX(event_time) AS last_registered
FROM stock_positions GROUP BY position_id
HAVING COUNT(DISTINCT (warehouse, product)) >= 2
"""

LATEST_READING_TIES_SQL = """
WITH latest AS (
  SELECT position_id, event_time, amount FROM stock_readings
  WHERE position_id IS NOT NULL AND event_time IS NOT NULL
  QUALIFY RANK() OVER (PARTITION BY position_id ORDER BY event_time DESC) = 1
)
SELECT position_id, event_time, COUNT(*) AS readings, COUNT(DISTINCT amount) AS distinct_amounts
FROM latest GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

STALE_POSITIONS_SQL = """
WITH last AS (SELECT position_id, MAX(event_time) AS last_event_time FROM stock_readings GROUP BY 1),
ids AS (SELECT DISTINCT position_id FROM stock_positions)
SELECT ids.position_id, last.last_event_time FROM ids LEFT JOIN last USING (position_id)
WHERE last.last_event_time IS NULL
   OR last.last_event_time < (SELECT MAX(event_time) FROM stock_readings) - INTERVAL 14 DAY
"""

OUT_OF_STOCK_POSITIONS_SQL = f"""
SELECT * FROM ({CURRENT_STOCK_SQL}) WHERE amount IS NOT NULL AND amount <= 0
"""

READING_LATENESS_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
         epoch_us(received_at) - epoch_us(event_time) AS delay_us
  FROM stock_readings WHERE event_time IS NOT NULL
)
SELECT day, COUNT(*) AS readings, COUNT(*) FILTER (WHERE delay_us > 3600000000) AS late_readings,
       CAST(FLOOR(MAX(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day
"""

READINGS_COMPACT_SQL = """
SELECT position_id, amount, event_time, received_at, COUNT(*) AS copies
FROM stock_readings GROUP BY ALL
"""

POSITION_HISTORY_SQL = """
WITH regs AS (SELECT DISTINCT position_id, warehouse, product, event_time FROM stock_positions),
t AS (SELECT DISTINCT position_id, event_time FROM stock_positions),
p AS (SELECT position_id, event_time,
             LEAD(event_time) OVER (PARTITION BY position_id ORDER BY event_time) AS valid_to FROM t)
SELECT regs.position_id, warehouse, product, regs.event_time AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM regs JOIN p ON regs.position_id = p.position_id AND regs.event_time = p.event_time
"""

# Exact distinct counts: the approximate jobs must equal these below 100 and
# stay within their error bound above.
DISTINCT_PRODUCTS_EXACT_SQL = """
SELECT warehouse, COUNT(DISTINCT product) AS approx_products FROM stock_positions GROUP BY warehouse
"""

READING_OUTLIERS_SQL = """
WITH h AS (
  SELECT r.position_id, p.warehouse, p.product, r.event_time, r.amount
  FROM stock_readings r JOIN stock_positions p ON r.position_id = p.position_id WHERE r.amount IS NOT NULL
), s AS (
  SELECT warehouse, product, AVG(CAST(amount AS DOUBLE)) AS m, STDDEV_POP(CAST(amount AS DOUBLE)) AS sd
  FROM h GROUP BY warehouse, product
)
SELECT h.position_id, h.warehouse, h.product, h.event_time, h.amount,
       (CAST(h.amount AS DOUBLE) - s.m) / s.sd AS z
FROM h JOIN s ON h.warehouse IS NOT DISTINCT FROM s.warehouse AND h.product IS NOT DISTINCT FROM s.product
WHERE s.sd > 0 AND ABS((CAST(h.amount AS DOUBLE) - s.m) / s.sd) > 4
"""

POSITION_READING_GAPS_SQL = """
WITH pts AS (
  SELECT DISTINCT position_id, event_time FROM stock_readings
  WHERE position_id IS NOT NULL AND event_time IS NOT NULL
), g AS (
  SELECT position_id, LAG(event_time) OVER (PARTITION BY position_id ORDER BY event_time) AS gap_start,
         event_time AS gap_end FROM pts
)
SELECT position_id, gap_start, gap_end,
       CAST((epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS BIGINT) AS gap_seconds
FROM g WHERE gap_start IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY position_id ORDER BY epoch_us(gap_end) - epoch_us(gap_start) DESC,
                           gap_start) = 1
"""

WAREHOUSE_TURNOVER_SQL = f"""
WITH d AS ({READING_DELTAS_SQL})
SELECT p.warehouse, CAST(timezone('UTC', d.event_time) AS DATE) AS day, COUNT(*) AS changes,
       CAST(SUM(ABS(d.delta)) AS DECIMAL(38, 2)) AS turnover
FROM d JOIN stock_positions p ON d.position_id = p.position_id
WHERE d.delta IS NOT NULL
GROUP BY 1, 2
"""

STOCKOUT_PERIODS_SQL = """
WITH pts AS (
  SELECT position_id, event_time, MAX(amount) <= 0 AS is_out FROM stock_readings
  WHERE position_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
),
flagged AS (
  SELECT *, COALESCE(LAG(is_out) OVER (PARTITION BY position_id ORDER BY event_time), FALSE) AS was_out FROM pts
),
turns AS (
  SELECT position_id, event_time AS started_at, is_out,
         LEAD(event_time) OVER (PARTITION BY position_id ORDER BY event_time) AS ended_at
  FROM flagged WHERE is_out <> was_out
)
SELECT position_id, started_at, ended_at FROM turns WHERE is_out
"""

READINGS_BY_REGISTRATION_SQL = """
WITH regs AS (SELECT DISTINCT position_id, warehouse, product, event_time FROM stock_positions),
r AS (SELECT ROW_NUMBER() OVER () AS n, position_id, amount, event_time FROM stock_readings),
held AS (
  SELECT r.n, MAX(regs.event_time) AS registered_at
  FROM r JOIN regs ON r.position_id = regs.position_id AND regs.event_time <= r.event_time GROUP BY r.n
)
SELECT r.position_id, r.amount, r.event_time, regs.warehouse, regs.product, regs.event_time AS registered_at
FROM r LEFT JOIN held ON r.n = held.n
LEFT JOIN regs ON regs.position_id = r.position_id AND regs.event_time = held.registered_at
"""
