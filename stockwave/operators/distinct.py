"""Distinct counts per group: exact for small groups, estimated for large ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwave.session import save_table

EXACT_BELOW = 128


def distinct_counts(rows: DataFrame, group: str, value: Column, name: str, lg_k: int = 14) -> DataFrame:
    """Distinct non-NULL values of each group: (group, name).

    Sketches are built per task and merged, so a large group never gathers
    its rows in one place; they are within about 1%.  Hashes that collide
    would make a small group's count too low now and then, so groups that the
    sketch puts below 128 are counted again exactly, from their rows alone.
    """
    # A sketch skips empty strings, so every value gets a character in front.
    rows = rows.select(F.col(group).alias("_group"), value.alias("_value"))
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col("_value").cast("string")), lg_k)
    estimates = save_table(rows.groupBy("_group").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("_estimate")), "distinct-estimates")
    small = estimates.filter(F.col("_estimate") < EXACT_BELOW).select(F.col("_group").alias("_small"))
    exact = (rows.join(small, F.col("_group").eqNullSafe(F.col("_small")), "left_semi")
             .groupBy("_group").agg(F.count_distinct("_value").alias(name)))
    large = estimates.filter(F.col("_estimate") >= EXACT_BELOW).withColumnRenamed("_estimate", name)
    return exact.unionByName(large).withColumnRenamed("_group", group)
