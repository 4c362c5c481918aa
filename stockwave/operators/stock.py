"""Warehouse-stock operators over readings and the position registry.

Readings are absolute stock levels (not deltas) of a position at an event
time; the latest is the current amount.  Positions map a position id to a
warehouse and a product; an id may be registered more than once, and every
registration joins (an inner join multiplies rows, as the registry says).

Aggregates that only need per-position partial results pre-aggregate the
readings by position before joining the registry, so the join moves one row
per position instead of every reading, and a position with a huge share of
the readings cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwave.operators.distinct import distinct_counts
from stockwave.operators.latest import latest_rows
from stockwave.session import save_table

KEY = "position_id"


def _registry(positions: DataFrame) -> DataFrame:
    return positions.select(KEY, "warehouse", "product")


def utc_floor(col: str | Column, seconds: int) -> Column:
    """Start of the UTC period of ``seconds`` holding a timestamp (epoch arithmetic,
    so it does not depend on the session time zone)."""
    c = F.col(col) if isinstance(col, str) else col
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(step)).cast("bigint") * F.lit(step))


def utc_day(col: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def mean_of(sum_col: Column, count_col: Column) -> Column:
    """Arithmetic mean from an exact sum and a count, as a double; NULL for 0."""
    return F.try_divide(sum_col.cast("double"), count_col.cast("double"))


def latest_event_time(readings: DataFrame) -> DataFrame:
    """Greatest non-NULL event time per position (NULL ids form one group)."""
    return readings.groupBy(KEY).agg(F.max("event_time").alias("event_time"))


def latest_amount(readings: DataFrame) -> DataFrame:
    """Readings at each position's latest event time: (position_id, amount)."""
    latest = latest_rows(readings.select(KEY, "amount", "event_time"), KEY)
    return latest.select(KEY, "amount")


def amount_history(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Every reading joined to every registration of its position."""
    return (readings.select(KEY, "amount")
            .join(_registry(positions), KEY, "inner")
            .select(KEY, "warehouse", "product", "amount"))


def current_stock(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Latest reading(s) of each registered position with warehouse and product."""
    return (latest_amount(readings)
            .join(_registry(positions), KEY, "inner")
            .select(KEY, "warehouse", "product", "amount"))


def amount_stats(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Max, min and mean amount per warehouse and product over all readings.

    The mean is per joined reading: an exact decimal sum divided by the count
    of non-NULL amounts, so the result does not depend on row order.
    """
    per_position = readings.groupBy(KEY).agg(
        F.max("amount").alias("mx"), F.min("amount").alias("mn"),
        F.sum("amount").alias("s"), F.count("amount").alias("n"))
    joined = per_position.join(_registry(positions), KEY, "inner")
    return joined.groupBy("warehouse", "product").agg(
        F.max("mx").alias("max_amount"),
        F.min("mn").alias("min_amount"),
        mean_of(F.sum("s"), F.sum("n")).alias("avg_amount"))


def stock_as_of(readings: DataFrame, as_of) -> DataFrame:
    """Stock of each position as it stood at ``as_of``: latest readings at or before it."""
    taken = readings.filter(F.col(KEY).isNotNull() & (F.col("event_time") <= F.lit(as_of)))
    return latest_rows(taken.select(KEY, "event_time", "amount"), KEY).select(KEY, "event_time", "amount")


def daily_closing_stock(readings: DataFrame) -> DataFrame:
    """End-of-day stock per position and UTC day with readings.

    ``max(struct(event_time, amount))`` picks the closing time and, among the
    readings at that time, the largest amount (NULL sorts lowest), in one
    partially-aggregated pass.
    """
    valid = readings.filter(F.col(KEY).isNotNull() & F.col("event_time").isNotNull())
    daily = valid.groupBy(KEY, utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(F.struct("event_time", "amount")).alias("close"))
    return daily.select(KEY, "day", "readings",
                        F.col("close.event_time").alias("close_time"),
                        F.col("close.amount").alias("closing_amount"))


def daily_amount_stats(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Daily min, max and mean reading per warehouse and product."""
    per_day = (readings.filter(F.col("event_time").isNotNull())
               .groupBy(KEY, utc_day("event_time").alias("day"))
               .agg(F.count(F.lit(1)).alias("r"), F.min("amount").alias("mn"),
                    F.max("amount").alias("mx"), F.sum("amount").alias("s"),
                    F.count("amount").alias("n")))
    joined = per_day.join(_registry(positions), KEY, "inner")
    return joined.groupBy("warehouse", "product", "day").agg(
        F.sum("r").alias("readings"),
        F.min("mn").alias("min_amount"),
        F.max("mx").alias("max_amount"),
        mean_of(F.sum("s"), F.sum("n")).alias("avg_amount"))


def reading_deltas(readings: DataFrame, bucket: str = "day") -> DataFrame:
    """Change in each position's stock between consecutive reading times.

    Readings at one time collapse to one point (largest non-NULL amount).
    The previous point is found inside (position, time bucket) windows, and
    the first point of a bucket takes the last point of the position's
    previous non-empty bucket from a small per-bucket summary.  So no single
    task has to sort all points of a position that holds most readings.
    """
    points = (readings.filter(F.col(KEY).isNotNull() & F.col("event_time").isNotNull())
              .groupBy(KEY, "event_time").agg(F.max("amount").alias("amount"))
              .withColumn("_bucket", F.date_trunc(bucket, "event_time")))
    in_bucket = Window.partitionBy(KEY, "_bucket").orderBy("event_time")
    points = (points
              .withColumn("_prev_t", F.lag("event_time").over(in_bucket))
              .withColumn("_prev_a", F.lag("amount").over(in_bucket)))
    last_of_bucket = (points.groupBy(KEY, "_bucket")
                      .agg(F.max(F.struct("event_time", "amount")).alias("_last")))
    by_bucket = Window.partitionBy(KEY).orderBy("_bucket")
    carry = last_of_bucket.select(KEY, "_bucket", F.lag("_last").over(by_bucket).alias("_carry"))
    out = points.join(carry, [KEY, "_bucket"], "inner")
    first_in_bucket = F.col("_prev_t").isNull()
    prev_t = F.when(first_in_bucket, F.col("_carry.event_time")).otherwise(F.col("_prev_t"))
    prev_a = F.when(first_in_bucket, F.col("_carry.amount")).otherwise(F.col("_prev_a"))
    return out.select(
        KEY, "event_time", "amount",
        prev_t.alias("prev_event_time"),
        (F.col("amount").cast(T.DecimalType(19, 2)) - prev_a.cast(T.DecimalType(19, 2)))
        .cast(T.DecimalType(19, 2)).alias("delta"))


def warehouse_stock_rollup(current: DataFrame) -> DataFrame:
    """Total current stock per (warehouse, product), per warehouse and overall.

    ``rollup`` computes the levels in one aggregation; ``grouping_id`` tells a
    rolled-up NULL from a stored NULL warehouse or product.  One row that
    counts for nothing is added, so that the overall row is there without any
    stock too, with zero rows.
    """
    columns = ["warehouse", "product", "amount", KEY]
    nothing = current.sparkSession.range(1).select(
        *[F.lit(None).cast(current.schema[c].dataType).alias(c) for c in columns], F.lit(0).alias("_counts"))
    agg = current.select(*columns, F.lit(1).alias("_counts")).unionByName(nothing).rollup("warehouse", "product").agg(
        F.grouping_id().alias("_gid"),
        F.sum("amount").cast(T.DecimalType(28, 2)).alias("total_amount"),
        F.sum("_counts").alias("rows"),
        F.count_distinct(KEY).alias("positions"))
    level = (F.when(F.col("_gid") == 0, "product")
              .when(F.col("_gid") == 1, "warehouse").otherwise("total"))
    return (agg.select(level.alias("level"), "warehouse", "product", "total_amount", "rows", "positions")
            .filter((F.col("rows") > 0) | (F.col("level") == "total")))


def orphan_readings(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Readings with a NULL position id or an id no registration has."""
    cols = [KEY, "amount", "event_time", "received_at"]
    null_ids = readings.filter(F.col(KEY).isNull()).select(*cols, F.lit("null_position").alias("reason"))
    unknown = (readings.filter(F.col(KEY).isNotNull())
               .join(positions.select(KEY), KEY, "left_anti")
               .select(*cols, F.lit("unknown_position").alias("reason")))
    return null_ids.unionByName(unknown)


def positions_without_readings(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct registrations whose id never occurs among the readings."""
    read_ids = readings.select(KEY).distinct()
    return (positions.select(KEY, "warehouse", "product", "event_time").distinct()
            .join(read_ids, KEY, "left_anti"))


def conflicting_positions(positions: DataFrame) -> DataFrame:
    """Ids registered with more than one (warehouse, product) pair."""
    pairs = positions.groupBy(KEY, "warehouse", "product").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    return (pairs.groupBy(KEY).agg(
                F.count(F.lit(1)).alias("versions"),
                F.min("first").alias("first_registered"),
                F.max("last").alias("last_registered"))
            .filter(F.col("versions") >= 2))


def latest_reading_ties(readings: DataFrame) -> DataFrame:
    """Positions with several readings at their latest time."""
    valid = readings.filter(F.col(KEY).isNotNull() & F.col("event_time").isNotNull())
    latest = latest_rows(valid.select(KEY, "event_time", "amount"), KEY)
    return (latest.groupBy(KEY, "event_time")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("amount").alias("distinct_amounts"))
            .filter(F.col("readings") >= 2))


def stale_positions(positions: DataFrame, readings: DataFrame, days: int = 14) -> DataFrame:
    """Registered ids not read for ``days`` days before the newest reading."""
    newest = readings.select(F.max("event_time")).scalar()
    last = readings.groupBy(KEY).agg(F.max("event_time").alias("last_event_time"))
    ids = positions.select(KEY).distinct()
    cutoff = newest - F.make_interval(days=F.lit(days))
    joined = ids.join(last, KEY, "left")
    return (joined.filter(F.col("last_event_time").isNull() | (F.col("last_event_time") < cutoff))
            .select(KEY, "last_event_time"))


def out_of_stock_positions(current: DataFrame) -> DataFrame:
    """Current-stock rows whose amount is zero or negative."""
    return current.filter(F.col("amount").isNotNull() & (F.col("amount") <= 0))


def reading_lateness(readings: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of event time: readings, late readings and the worst delay."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    valid = readings.filter(F.col("event_time").isNotNull()).select(
        utc_day("event_time").alias("day"), delay_us.alias("_delay_us"))
    return valid.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("_delay_us") > late_after_seconds * 1_000_000, 1)).alias("late_readings"),
        F.floor(F.max("_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"))


def amount_quantiles_approx(readings: DataFrame, positions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 amount per warehouse and product."""
    history = amount_history(readings, positions).filter(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = history.groupBy("warehouse", "product").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("warehouse", "product", "n",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_products_approx(positions: DataFrame) -> DataFrame:
    """Distinct non-NULL products per warehouse, exact for small ranges and within about 1% for large ones."""
    return distinct_counts(positions, "warehouse", F.col("product"), "approx_products")


def reading_outliers(readings: DataFrame, positions: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Joined readings more than ``threshold`` population deviations from their group mean."""
    history = (readings.filter(F.col("amount").isNotNull()).select(KEY, "event_time", "amount")
               .join(_registry(positions), KEY, "inner"))
    x = F.col("amount").cast("double")
    stats = history.groupBy("warehouse", "product").agg(
        F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_std"))
    stats = stats.withColumnsRenamed({"warehouse": "_w", "product": "_p"})
    # NULL warehouse or product is a group of its own, so match null-safely.
    same_group = (history["warehouse"].eqNullSafe(stats["_w"]) & history["product"].eqNullSafe(stats["_p"]))
    joined = history.join(stats, same_group, "inner")
    z = (x - F.col("_mean")) / F.col("_std")
    return (joined.filter((F.col("_std") > 0) & (F.abs(z) > threshold))
            .select(KEY, "warehouse", "product", "event_time", "amount", z.alias("z")))


def readings_compact(readings: DataFrame) -> DataFrame:
    """Exact repeated readings collapsed to one row with their number of copies."""
    cols = [KEY, "amount", "event_time", "received_at"]
    return readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def position_history(positions: DataFrame) -> DataFrame:
    """Versioned registry: each distinct registration with its validity period."""
    regs = positions.select(KEY, "warehouse", "product", "event_time").distinct()
    times = regs.select(KEY, "event_time").distinct()
    w = Window.partitionBy(KEY).orderBy("event_time")
    periods = times.withColumn("valid_to", F.lead("event_time").over(w))
    return (regs.join(periods, [KEY, "event_time"], "inner")
            .select(KEY, "warehouse", "product",
                    F.col("event_time").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def position_reading_gaps(readings: DataFrame) -> DataFrame:
    """Longest silence of each position: the widest gap between consecutive reading times.

    Built on the same skew-safe consecutive-point pairing as reading_deltas.
    One row per position with at least two distinct reading times:
    position_id, gap_start, gap_end, gap_seconds (ties: the earliest gap).
    """
    pairs = reading_deltas(readings).filter(F.col("prev_event_time").isNotNull())
    gap = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    widest = pairs.groupBy(KEY).agg(F.max_by(F.struct("prev_event_time", "event_time"),
                                             F.struct(gap, -F.unix_micros("prev_event_time"))).alias("g"),
                                    F.max(gap).alias("_gap_us"))
    return widest.select(KEY, F.col("g.prev_event_time").alias("gap_start"), F.col("g.event_time").alias("gap_end"),
                         (F.col("_gap_us") / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"))


def warehouse_turnover(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Per warehouse and UTC day: stock changes and their total absolute size.

    Changes are the non-NULL deltas between consecutive reading times of a
    position (as in reading_deltas), attributed to the day of the later
    reading and to every registration of the position.  Deltas are summed
    per position and day before the registry join.
    """
    deltas = reading_deltas(readings).filter(F.col("delta").isNotNull())
    per_day = deltas.groupBy(KEY, utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs("delta")).alias("s"))
    joined = per_day.join(positions.select(KEY, "warehouse"), KEY, "inner")
    return joined.groupBy("warehouse", "day").agg(
        F.sum("n").alias("changes"), F.sum("s").cast(T.DecimalType(38, 2)).alias("turnover"))


def stockout_periods(readings: DataFrame) -> DataFrame:
    """When each position ran out of stock and when it was filled again: (position_id, started_at, ended_at).

    A position turns at a point where it becomes empty (zero or less) or is
    no longer so.  Turns alternate, so the one before a refill is the start of
    its period; a last turn to empty is a period still open (NULL end).
    Readings without a position, time or amount are left out.
    """
    points = reading_deltas(readings.filter(F.col("amount").isNotNull()))
    was_empty = F.coalesce(F.col("amount") - F.col("delta") <= 0, F.lit(False))
    turns = save_table(points.filter((F.col("amount") <= 0) != was_empty).select(KEY, "event_time", "amount"), "stock_turns")
    closed = reading_deltas(turns).filter(F.col("amount") > 0).select(
        KEY, F.col("prev_event_time").alias("started_at"), F.col("event_time").alias("ended_at"))
    last = turns.groupBy(KEY).agg(F.max(F.struct("event_time", "amount")).alias("last"))
    still_open = last.filter(F.col("last.amount") <= 0).select(
        KEY, F.col("last.event_time").alias("started_at"), F.lit(None).cast("timestamp").alias("ended_at"))
    return closed.unionByName(still_open)


def readings_by_registration(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Every reading with the registration of its position that held when it was taken.

    That is the newest one at or before the reading; several different ones at
    that time give a row each, and a reading without any has NULLs.  The
    newest time is sought among the registrations of the reading's UTC day
    first and then taken from the position's earlier days, so no task has to
    sort a whole position.
    """
    registered = save_table(positions.filter(F.col(KEY).isNotNull() & F.col("event_time").isNotNull())
                            .select(KEY, "warehouse", "product", F.col("event_time").alias("registered_at")).distinct(),
                            "registrations")
    placed = F.col(KEY).isNotNull() & F.col("event_time").isNotNull()
    rows = readings.select(KEY, "amount", "event_time")
    times = registered.select(KEY, F.lit(None).cast(rows.schema["amount"].dataType).alias("amount"),
                              F.col("registered_at").alias("event_time"), F.col("registered_at").alias("at")).distinct()
    both = (rows.filter(placed).withColumn("at", F.lit(None).cast("timestamp")).withColumn("is_reading", F.lit(True))
            .unionByName(times.withColumn("is_reading", F.lit(False))).withColumn("day", utc_day("event_time")))
    earlier = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(KEY, "day").agg(F.max("at").alias("at"))
               .select(KEY, "day", F.max("at").over(earlier).alias("carried")))
    so_far = Window.partitionBy(KEY, "day").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    dated = (both.withColumn("at", F.max("at").over(so_far)).filter("is_reading").join(carried, [KEY, "day"])
             .select(KEY, "amount", "event_time", F.coalesce("at", "carried").alias("registered_at")))
    unplaced = rows.filter(~placed).withColumns({
        "warehouse": F.lit(None).cast("string"), "product": F.lit(None).cast("string"),
        "registered_at": F.lit(None).cast("timestamp")})
    return (dated.join(registered, [KEY, "registered_at"], "left")
            .select(KEY, "amount", "event_time", "warehouse", "product", "registered_at").unionByName(unplaced))
