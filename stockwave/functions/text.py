"""Text normalisation and word shingles for duplicate detection.

Normalisation is Unicode NFKC, then lower case, then every run of white
space (any Unicode space, no-break space included) collapsed to one space
and the ends trimmed.  Spark has no NFKC function, so this one step runs as
an Arrow-batched pandas UDF; the shingles are built with Spark's own array
functions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_text_value(text: str | None) -> str | None:
    """Normalise one text (the per-row helper behind ``normalize_text``)."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


@F.pandas_udf(T.StringType())
def _normalize_batch(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_text_value, na_action="ignore")


# Marked so that a filter on the result doesn't run the function a second time.
_normalize_batch = _normalize_batch.asNondeterministic()


def normalize_text(col: str | Column) -> Column:
    """Column of normalised texts (NULL stays NULL)."""
    return _normalize_batch(F.col(col) if isinstance(col, str) else col)


def word_shingles(col: str | Column, size: int = 3) -> Column:
    """Distinct runs of ``size`` consecutive words of a normalised text.

    A text with fewer words than ``size`` has one shingle, itself.
    """
    text = F.col(col) if isinstance(col, str) else col
    words = F.split(text, " ")
    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(1), n - (size - 1)),
                       lambda i: F.array_join(F.slice(words, i, size), " "))
    return F.when(n < size, F.array(text)).otherwise(F.array_distinct(runs))
