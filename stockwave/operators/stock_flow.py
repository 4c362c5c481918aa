"""Stock as it changes over time: levels by day, speed of products, and the registry behind them.

A position's stock is a step function.  Its steps add up over positions, so
totals of any group come from sums of steps and one running total; no position
is ever filled in for days on which nothing changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwave.operators.stock import KEY, daily_closing_stock, reading_deltas

TOTAL = T.DecimalType(28, 2)
WEEK = 7


def stock_level_history(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Stock of each warehouse and product on every day on which one of its positions was read.

    A position keeps its last closing amount until its next reading day and
    counts once under each warehouse and product that it is registered with.
    Readings without a position, time or amount are left out.  Returns
    warehouse, product, day, total_amount and positions, the number of
    positions with a known amount.  The running total of a pair has a row a day
    at most.
    """
    closings = daily_closing_stock(readings.filter(F.col("amount").isNotNull()))
    before = F.lag("closing_amount").over(Window.partitionBy(KEY).orderBy("day"))
    steps = closings.select(KEY, "day", (F.col("closing_amount") - F.coalesce(before, F.lit(0))).cast(TOTAL).alias("step"),
                            before.isNull().cast("int").alias("first"))
    pairs = positions.select(KEY, "warehouse", "product").distinct()
    daily = steps.join(pairs, KEY).groupBy("warehouse", "product", "day").agg(F.sum("step").alias("step"), F.sum("first").alias("first"))
    so_far = Window.partitionBy("warehouse", "product").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("warehouse", "product", "day", F.sum("step").over(so_far).cast(TOTAL).alias("total_amount"),
                        F.sum("first").over(so_far).alias("positions"))


def product_stock_velocity(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Stock moved by each product in a week, relative to what it had in stock on average over the week's days.

    A week starts on Monday, UTC.  A step made on some day counts for that and
    all later days of its week, and in full for later weeks.  A position counts
    once under each of its products.  Returns product, week_start,
    total_change, mean_stock and velocity, which is NULL unless stock was above 0.
    """
    points = reading_deltas(readings.filter(F.col("amount").isNotNull()))
    day = F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int")
    weekday = F.pmod(F.col("day") + 3, F.lit(WEEK))  # day 0 was a Thursday
    step = F.coalesce("delta", "amount").cast(TOTAL)
    weekly = points.withColumn("day", day).groupBy(KEY, F.date_from_unix_date(F.col("day") - weekday).alias("week_start")).agg(
        F.sum(F.abs(F.coalesce("delta", F.lit(0)))).alias("change"), F.sum(step).alias("step"),
        F.sum(step * (WEEK - weekday)).alias("stock_days"))
    sums = (weekly.join(positions.select(KEY, "product").distinct(), KEY).groupBy("product", "week_start")
            .agg(*[F.sum(c).cast(TOTAL).alias(c) for c in ("change", "step", "stock_days")]))
    earlier = Window.partitionBy("product").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("step").over(earlier), F.lit(0))
    mean = (carried * WEEK + F.col("stock_days")).cast("double") / WEEK
    return (sums.select("product", "week_start", F.col("change").alias("total_change"), mean.alias("mean_stock"))
            .withColumn("velocity", F.when(F.col("mean_stock") > 0, F.col("total_change").cast("double") / F.col("mean_stock"))))


def clean_code(code: str | Column) -> Column:
    """A warehouse or product code in upper case, without white space of any kind at its ends."""
    return F.upper(F.regexp_replace(code, r"(?U)^\s+|\s+$", ""))


def clean_position_registry(positions: DataFrame) -> DataFrame:
    """The latest registration of each position, with its codes in one spelling.

    Several different registrations at that time give a row each, marked as
    ambiguous.  Returns position_id, warehouse, product, registered_at, ambiguous.
    """
    clean = positions.select(KEY, clean_code("warehouse").alias("warehouse"), clean_code("product").alias("product"), "event_time")
    latest = clean.groupBy(KEY, "warehouse", "product").agg(F.max("event_time").alias("registered_at"))
    position = Window.partitionBy(KEY)
    return (latest.withColumn("newest", F.max("registered_at").over(position)).filter(F.col("registered_at").eqNullSafe(F.col("newest")))
            .select(KEY, "warehouse", "product", "registered_at", (F.count(F.lit(1)).over(position) > 1).alias("ambiguous")))


def respelled_codes(positions: DataFrame) -> DataFrame:
    """Stored spellings that differ from their clean code: kind, stored, clean and the number of registrations."""
    codes = positions.select(F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("stored"), clean_code(c).alias("clean"))
                                                 for c in ("warehouse", "product")])).alias("code")).select("code.*")
    return codes.filter(F.col("stored") != F.col("clean")).groupBy("kind", "stored", "clean").agg(F.count(F.lit(1)).alias("registrations"))
