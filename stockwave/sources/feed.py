"""The raw reading feed: CSV files delivered line by line.

Each ``feed_file`` is one CSV file; line 1 is its header and is never data.
A data line is valid when, after trimming spaces and tabs around each
comma-separated field, it has exactly three fields: a 64-bit integer id, an
amount (optional minus, digits, optionally a point and one or two digits)
and integer epoch seconds from 2000-01-01 up to 2100-01-01.  Everything else
is quarantined with the label of the first check it fails.  Parsing is
plain column expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwave.schemas import AMOUNT

EPOCH_MIN = 946684800    # 2000-01-01 00:00:00 UTC, inclusive
EPOCH_MAX = 4102444800   # 2100-01-01 00:00:00 UTC, exclusive

# Ended by \z, as $ would also match before a final line break.
INTEGER = r"^-?[0-9]+\z"
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def _trim_field(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def classify_feed(feed: DataFrame) -> DataFrame:
    """Every non-header line with its parsed values and ``reason`` (NULL when valid)."""
    fields = F.split(F.col("line"), ",", -1)
    id_s, amount_s, time_s = (_trim_field(F.get(fields, i)) for i in range(3))
    pid = F.when(id_s.rlike(INTEGER), id_s.try_cast("bigint"))
    amount = F.when(amount_s.rlike(AMOUNT_TEXT), amount_s.try_cast(AMOUNT))
    epoch = F.when(time_s.rlike(INTEGER), time_s.try_cast("bigint"))
    reason = (F.when(F.trim(F.col("line"), F.lit(" \t")) == "", "empty_line")
              .when(F.size(fields) != 3, "field_count")
              .when(pid.isNull(), "bad_position_id")
              .when(amount.isNull(), "bad_amount")
              .when(epoch.isNull(), "bad_event_time")
              .when((epoch < EPOCH_MIN) | (epoch >= EPOCH_MAX), "event_time_out_of_range"))
    return (feed.filter(F.col("line_no") != 1)
            .select("feed_file", "line_no", "line",
                    pid.alias("position_id"), amount.alias("amount"),
                    F.when((epoch >= EPOCH_MIN) & (epoch < EPOCH_MAX), F.timestamp_seconds(epoch))
                    .alias("event_time"),
                    reason.alias("reason")))


def valid_readings(classified: DataFrame) -> DataFrame:
    """Typed readings of the valid lines: (feed_file, line_no, position_id, amount, event_time)."""
    return (classified.filter(F.col("reason").isNull())
            .select("feed_file", "line_no", "position_id", "amount", "event_time"))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Invalid data lines as stored, with the first failed check."""
    return classified.filter(F.col("reason").isNotNull()).select("feed_file", "line_no", "line", "reason")


def feed_report(feed: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: lines read (header included), valid and rejected data lines."""
    read = feed.groupBy("feed_file").agg(F.count(F.lit(1)).alias("lines_read"))
    status = classified.groupBy("feed_file").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"))
    return (read.join(status, "feed_file", "left")
            .select("feed_file", "lines_read", F.coalesce("valid", F.lit(0)).alias("valid"),
                    F.coalesce("rejected", F.lit(0)).alias("rejected")))
