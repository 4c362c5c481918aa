"""Latest rows per key, keeping ties.

"Latest" is by a time column, not by file order.  A NULL time ranks below
any real time, so a key whose times are all NULL keeps all its rows, and
rows tied at the greatest time are all kept, exact repeats included.  That
is ``rank() = 1``, not ``row_number()``.

Spark plans ``rank() = 1`` with a partial ``WindowGroupLimit`` before the
shuffle: every map task keeps only its local latest rows per key, so a key
holding a large share of the rows sends only its local winners through the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_latest_rank"


def latest_rows(df: DataFrame, keys: str | Sequence[str], time_col: str = "event_time") -> DataFrame:
    """Rows of ``df`` at the greatest ``time_col`` of their key, ties kept."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    window = Window.partitionBy(*keys).orderBy(F.col(time_col).desc_nulls_last())
    return (df.withColumn(_RANK, F.rank().over(window))
              .filter(F.col(_RANK) == 1)
              .drop(_RANK))


def top_k_rows(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
               rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each partition in ``order`` (a total order).

    ``row_number() <= k`` is planned with a partial ``WindowGroupLimit``, so
    each map task forwards at most ``k`` rows per partition key and the final
    ranking sees a bounded input even when there are few partition keys.
    """
    window = Window.partitionBy(*partition).orderBy(*order)
    name = rank_col or "_top_rank"
    out = df.withColumn(name, F.row_number().over(window)).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)
