"""CSV files of stock readings: ids, plain decimal amounts, epoch-second times."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwave.schemas import AMOUNT

# Epoch seconds must be read as numbers: a timestamp schema would silently
# turn them into NULLs, and NULL times would make every reading look current.
# A decimal keeps the microseconds of any timestamp.
EPOCH = T.DecimalType(20, 6)

READINGS_CSV = T.StructType([
    T.StructField("position_id", T.LongType()),
    T.StructField("amount", AMOUNT),
    T.StructField("event_time", EPOCH),
])


POSITIONS_CSV = T.StructType([
    T.StructField("position_id", T.LongType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("event_time", EPOCH),
])


# Strings come back exactly as stored: quotes are doubled, line breaks quoted, and an empty string is
# told from a NULL by the quotes around nothing, which are read as a character that no code holds.
_EXACT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_EMPTY = "\x01"


def _epoch_text(time: str) -> Column:
    """A timestamp column as epoch seconds, with a fraction only where it has one."""
    seconds = (F.unix_micros(time).cast("decimal(20,0)") * F.lit(Decimal("0.000001"))).cast(EPOCH)
    return F.regexp_replace(seconds.cast("string"), r"\.?0+$", "")


def write_positions_csv(positions: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the registry as CSV files with a header; times as epoch seconds, NULL as nothing."""
    out = positions.select(F.col("position_id").cast("bigint").alias("positionId"), "warehouse", "product",
                           _epoch_text("event_time").alias("eventTime"))
    out.write.mode(mode).options(**_EXACT).csv(path)


def read_positions_csv(spark: SparkSession, path: str, schema: T.StructType | None = POSITIONS_CSV) -> DataFrame:
    """Read registry CSVs (id, warehouse, product, epoch-second time) into the registry schema."""
    reader = spark.read.options(**_EXACT).option("multiLine", True).option("emptyValue", _EMPTY)
    raw = reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)
    raw = raw.toDF("position_id", "warehouse", "product", "event_time")
    text = lambda c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c)
    return raw.select(F.col("position_id").cast("bigint").alias("position_id"), text("warehouse"), text("product"),
                      F.timestamp_seconds(F.col("event_time").cast(EPOCH)).alias("event_time"))


def write_exact_readings_csv(readings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write readings as CSV files with the registry's style of header; times keep their fraction of a second."""
    out = readings.select(F.col("position_id").cast("bigint").alias("positionId"), F.col("amount").cast("string").alias("amount"),
                          _epoch_text("event_time").alias("eventTime"))
    out.write.mode(mode).option("header", True).csv(path)


def write_readings_csv(readings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write readings as CSV files with a header: ids, plain decimals, whole epoch seconds; NULL empty."""
    out = readings.select(
        F.col("position_id").cast("bigint").alias("position_id"),
        F.col("amount").cast("string").alias("amount"),
        F.unix_seconds("event_time").alias("event_time"))
    out.write.mode(mode).option("header", True).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring column types (one extra pass)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_readings_csv(spark: SparkSession, path: str, schema: T.StructType | None = READINGS_CSV) -> DataFrame:
    """Read reading CSVs into typed readings (timestamps from epoch seconds).

    With a schema no inference pass is needed; pass ``None`` to infer.
    """
    raw = (spark.read.option("header", True).schema(schema).csv(path) if schema is not None
           else read_csv_inferred(spark, path)).toDF("position_id", "amount", "event_time")
    return raw.select(
        F.col("position_id").cast("bigint").alias("position_id"),
        F.col("amount").cast(AMOUNT).alias("amount"),
        F.timestamp_seconds(F.col("event_time").cast(EPOCH)).alias("event_time"))
