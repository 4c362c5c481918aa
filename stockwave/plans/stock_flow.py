"""Jobs over stock as it changes: each reads the stock tables from a data folder.

The ``*_SQL`` constants state the results in SQL over the same tables, filling
in every position for every day; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwave.operators import stock_flow as flow
from stockwave.session import save_table
from stockwave.sources.tables import read_table


def stock_level_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day stock of each warehouse and product, written as a table."""
    return save_table(flow.stock_level_history(read_table(spark, data_dir, "stock_readings"),
                                               read_table(spark, data_dir, "stock_positions")), "stock_level_history")


def product_stock_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly stock changes of each product relative to its mean stock."""
    return flow.product_stock_velocity(read_table(spark, data_dir, "stock_readings"), read_table(spark, data_dir, "stock_positions"))


def clean_position_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean registry, written as a table, with the spellings that it changed in a table beside it."""
    positions = read_table(spark, data_dir, "stock_positions")
    save_table(flow.respelled_codes(positions), "respelled_codes")
    return save_table(flow.clean_position_registry(positions), "clean_position_registry")


_CLOSINGS = """
pts AS (
  SELECT position_id, event_time, MAX(amount) AS amount FROM stock_readings
  WHERE position_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
), closings AS (
  SELECT position_id, CAST(timezone('UTC', event_time) AS DATE) AS day, arg_max(amount, event_time) AS amount FROM pts GROUP BY 1, 2
)"""

STOCK_LEVEL_HISTORY_SQL = f"""
WITH {_CLOSINGS}, members AS (
  SELECT DISTINCT warehouse, product, position_id FROM stock_positions
), days AS (
  SELECT DISTINCT warehouse, product, day FROM members JOIN closings USING (position_id)
), held AS (
  SELECT d.warehouse, d.product, d.day, m.position_id FROM days d
  JOIN members m ON d.warehouse IS NOT DISTINCT FROM m.warehouse AND d.product IS NOT DISTINCT FROM m.product
)
SELECT h.warehouse, h.product, h.day, CAST(SUM(c.amount) AS DECIMAL(28, 2)) AS total_amount, COUNT(*) AS positions
FROM held h ASOF JOIN closings c ON h.position_id = c.position_id AND h.day >= c.day
GROUP BY 1, 2, 3
"""

PRODUCT_STOCK_VELOCITY_SQL = f"""
WITH {_CLOSINGS}, members AS (
  SELECT DISTINCT product, position_id FROM stock_positions
), moves AS (
  SELECT position_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week_start,
         COALESCE(ABS(amount - LAG(amount) OVER (PARTITION BY position_id ORDER BY event_time)), 0) AS change
  FROM pts
), weeks AS (
  SELECT product, week_start, SUM(change) AS total_change FROM members JOIN moves USING (position_id) GROUP BY 1, 2
), held AS (
  SELECT w.product, w.week_start, w.week_start + CAST(i.range AS INTEGER) AS day, m.position_id
  FROM weeks w JOIN members m ON w.product IS NOT DISTINCT FROM m.product CROSS JOIN range(7) i
), stock AS (
  SELECT h.product, h.week_start, CAST(SUM(c.amount) AS DOUBLE) / 7 AS mean_stock
  FROM held h ASOF JOIN closings c ON h.position_id = c.position_id AND h.day >= c.day GROUP BY 1, 2
)
SELECT w.product, w.week_start, CAST(w.total_change AS DECIMAL(28, 2)) AS total_change, s.mean_stock,
       CASE WHEN s.mean_stock > 0 THEN CAST(w.total_change AS DOUBLE) / s.mean_stock END AS velocity
FROM weeks w JOIN stock s ON w.product IS NOT DISTINCT FROM s.product AND w.week_start = s.week_start
"""

CLEAN_POSITION_REGISTRY_SQL = r"""
WITH clean AS (
  SELECT DISTINCT position_id, upper(regexp_replace(warehouse, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS warehouse,
         upper(regexp_replace(product, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS product, event_time AS registered_at
  FROM stock_positions QUALIFY event_time = MAX(event_time) OVER (PARTITION BY position_id)
)
SELECT *, COUNT(*) OVER (PARTITION BY position_id) > 1 AS ambiguous FROM clean
"""
