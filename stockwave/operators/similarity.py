"""Exact and near-duplicate message texts.

Near duplicates use prefix filtering (Chaudhuri et al., 2006; Bayardo et
al., 2007), an exact candidate method for a Jaccard threshold t: order all
shingles globally from rare to common; two sets with Jaccard at least t
must share one of the first |x| - ceil(t |x|) + 1 shingles of each set.
Candidate pairs come from an equi-join on those prefix shingles, which are
rare by construction, and every candidate is then verified with its exact
Jaccard index over the whole shingle sets.  Candidates are also cut by
the length filter and the positional filter (Xiao et al., 2008), both
exact.  No pair is capped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwave.functions.text import normalize_text, word_shingles
from stockwave.session import new_run_path, save_table


def normalized_texts(texts: DataFrame) -> DataFrame:
    """(message_id, normalized_text) with NULL and empty texts removed."""
    return (texts.select("message_id", normalize_text("text").alias("normalized_text"))
            .filter(F.col("normalized_text").isNotNull() & (F.col("normalized_text") != "")))


def message_text_duplicates(texts: DataFrame) -> DataFrame:
    """Normalised texts shared by at least two distinct messages, with their ids."""
    pairs = normalized_texts(texts).distinct()
    return (pairs.groupBy("normalized_text")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.array_sort(F.collect_list("message_id")).alias("message_ids"))
            .filter(F.col("messages") >= 2))


def near_duplicate_texts(texts: DataFrame, threshold: float = 0.9, shingle_size: int = 3) -> DataFrame:
    """Pairs of distinct normalised texts with shingle Jaccard at least ``threshold``."""
    spark = texts.sparkSession
    # Ids from monotonically_increasing_id are fixed by writing the texts once.
    docs = save_table(normalized_texts(texts).select("normalized_text").distinct()
                      .withColumn("doc", F.monotonically_increasing_id())
                      .withColumn("sh", word_shingles("normalized_text", shingle_size))
                      .withColumn("len", F.size("sh")), "near_duplicate_docs", new_run_path(spark, "near_dup"))
    # Candidates are found by the shingles' hashes, which are smaller to shuffle; a collision only adds a candidate.
    tokens = docs.select("doc", "len", F.explode(F.transform("sh", lambda s: F.xxhash64(s))).alias("s"))
    # Written before it is joined, so that adaptive execution can split a shingle found in most texts.
    freq = save_table(tokens.groupBy("s").agg(F.count(F.lit(1)).alias("df")), "shingle_counts")
    prefix_len = (F.col("len") - F.ceil(F.col("len") * F.lit(threshold)) + 1).cast("int")
    ordered = Window.partitionBy("doc").orderBy("df", "s")
    prefixes = (tokens.join(freq, "s", "inner")
                .withColumn("pos", F.row_number().over(ordered))
                .filter(F.col("pos") <= prefix_len)
                .select("s", "doc", "len", "pos"))
    a = prefixes.select("s", F.col("doc").alias("doc_a"), F.col("len").alias("len_a"), F.col("pos").alias("pos_a"))
    b = prefixes.select("s", F.col("doc").alias("doc_b"), F.col("len").alias("len_b"), F.col("pos").alias("pos_b"))
    # Positional filter: at the first shared shingle (positions i, j) the overlap is at
    # most 1 + min(|a| - i, |b| - j); Jaccard >= t needs overlap >= t / (1 + t) * (|a| + |b|).
    needed = F.ceil(F.lit(threshold / (1.0 + threshold)) * (F.col("len_a") + F.col("len_b")) - F.lit(1e-9))
    reachable = F.lit(1) + F.least(F.col("len_a") - F.col("pos_a"), F.col("len_b") - F.col("pos_b"))
    candidates = (a.join(b, "s", "inner")
                  .filter(F.col("doc_a") < F.col("doc_b"))
                  .filter((F.col("len_b") >= F.lit(threshold) * F.col("len_a"))
                          & (F.col("len_a") >= F.lit(threshold) * F.col("len_b")))
                  .filter(reachable >= needed)
                  .select("doc_a", "doc_b").distinct())
    left = docs.select(F.col("doc").alias("doc_a"), F.col("normalized_text").alias("ta"), F.col("sh").alias("sa"))
    right = docs.select(F.col("doc").alias("doc_b"), F.col("normalized_text").alias("tb"), F.col("sh").alias("sb"))
    scored = (candidates.join(left, "doc_a", "inner").join(right, "doc_b", "inner")
              .withColumn("similarity",
                          F.size(F.array_intersect("sa", "sb")).cast("double")
                          / F.size(F.array_union("sa", "sb")).cast("double")))
    kept = scored.filter(F.col("similarity") >= F.lit(threshold))
    return kept.select(F.least("ta", "tb").alias("text_a"), F.greatest("ta", "tb").alias("text_b"), "similarity")
