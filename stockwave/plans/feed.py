"""Jobs over the raw CSV reading feed: ingest, quarantine, current stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.operators.latest import latest_rows
from stockwave.session import new_run_path, save_table
from stockwave.sources import feed as fd
from stockwave.sources.tables import read_table


def ingest_feed(feed: DataFrame, root: str) -> dict[str, DataFrame]:
    """Parse the feed once and write valid readings, quarantine and a per-file report.

    Every line is written once, under its status; the two statuses' folders
    are the tables of readings and of quarantined lines.  The report is
    computed from them.  Returns the three written tables read back.
    """
    spark = feed.sparkSession
    classified = fd.classify_feed(feed).withColumn(
        "status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))
    lines_path = f"{root}/classified"
    classified.write.mode("errorifexists").partitionBy("status").parquet(lines_path)
    written = spark.read.parquet(lines_path)
    readings = fd.valid_readings(written.filter(F.col("status") == "valid"))
    quarantine = fd.quarantined_lines(written.filter(F.col("status") == "quarantine"))
    report = save_table(fd.feed_report(feed, written), "feed_report", f"{root}/report")
    return {"readings": readings, "quarantine": quarantine, "report": report}


def stock_feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed readings of the raw feed (quarantine and report written alongside)."""
    out = ingest_feed(read_table(spark, data_dir, "reading_feed"), new_run_path(spark, "feed_ingest"))
    return out["readings"]


def stock_feed_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid data lines of the raw feed with the first failed check."""
    classified = fd.classify_feed(read_table(spark, data_dir, "reading_feed"))
    return save_table(fd.quarantined_lines(classified), "feed_quarantine")


def feed_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw feed file: lines read (header included), valid and quarantined data lines."""
    feed = read_table(spark, data_dir, "reading_feed")
    return fd.feed_report(feed, fd.classify_feed(feed))


def feed_current_stock(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Latest feed readings per position (ties kept) with every registration."""
    latest = latest_rows(readings.select("position_id", "amount", "event_time"), "position_id")
    return (latest.join(positions.select("position_id", "warehouse", "product"), "position_id", "inner")
            .select("position_id", "warehouse", "product", "amount", "event_time"))


def feed_current_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock computed straight from the raw feed, written as a table."""
    root = new_run_path(spark, "feed_current_stock")
    out = ingest_feed(read_table(spark, data_dir, "reading_feed"), root)
    result = feed_current_stock(out["readings"], read_table(spark, data_dir, "stock_positions"))
    return save_table(result, "feed_current_stock", f"{root}/current_stock")


# --- Results stated in SQL over the same tables -----------------------------

FEED_CLASSIFIED_CTE = r"""
WITH f AS (
  SELECT feed_file, line_no, line, string_split(line, ',') AS parts FROM reading_feed WHERE line_no <> 1
), t AS (
  SELECT *, trim(parts[1], ' ' || chr(9)) AS id_s, trim(parts[2], ' ' || chr(9)) AS amount_s,
         trim(parts[3], ' ' || chr(9)) AS time_s
  FROM f
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(id_s, '-?[0-9]+') THEN TRY_CAST(id_s AS BIGINT) END AS position_id,
    CASE WHEN regexp_full_match(amount_s, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(amount_s AS DECIMAL(18, 2)) END
      AS amount,
    CASE WHEN regexp_full_match(time_s, '-?[0-9]+') THEN TRY_CAST(time_s AS BIGINT) END AS epoch
  FROM t
), c AS (
  SELECT feed_file, line_no, line, position_id, amount, epoch,
    CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'empty_line'
         WHEN len(parts) <> 3 THEN 'field_count'
         WHEN position_id IS NULL THEN 'bad_position_id'
         WHEN amount IS NULL THEN 'bad_amount'
         WHEN epoch IS NULL THEN 'bad_event_time'
         WHEN epoch < 946684800 OR epoch >= 4102444800 THEN 'event_time_out_of_range'
    END AS reason
  FROM p
), valid AS (
  SELECT feed_file, line_no, position_id, amount, to_timestamp(epoch) AS event_time FROM c WHERE reason IS NULL
)
"""

STOCK_FEED_INGEST_SQL = FEED_CLASSIFIED_CTE + "SELECT * FROM valid"

STOCK_FEED_QUARANTINE_SQL = FEED_CLASSIFIED_CTE + "SELECT feed_file, line_no, line, reason FROM c WHERE reason IS NOT NULL"

FEED_CURRENT_STOCK_SQL = FEED_CLASSIFIED_CTE + """
, latest AS (
  SELECT position_id, amount, event_time FROM valid
  QUALIFY RANK() OVER (PARTITION BY position_id ORDER BY event_time DESC NULLS LAST) = 1
)
SELECT l.position_id, s.warehouse, s.product, l.amount, l.event_time
FROM latest l JOIN stock_positions s ON l.position_id = s.position_id
"""

FEED_FILE_REPORT_SQL = FEED_CLASSIFIED_CTE + """
SELECT r.feed_file, r.lines_read, COALESCE(s.valid, 0) AS valid, COALESCE(s.rejected, 0) AS rejected
FROM (SELECT feed_file, COUNT(*) AS lines_read FROM reading_feed GROUP BY feed_file) r
LEFT JOIN (SELECT feed_file, COUNT(*) FILTER (WHERE reason IS NULL) AS valid,
                  COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM c GROUP BY feed_file) s
  ON r.feed_file = s.feed_file
"""
