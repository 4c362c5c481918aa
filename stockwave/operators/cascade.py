"""Retweet-cascade operators.

A retweets row is an edge ``user_id -> subscriber_id`` labelled by message:
the subscriber retweeted the message from the user.  A cascade starts at the
message's author; the first wave is the edges leaving the author for that
message, the second wave the edges leaving a first-wave subscriber for the
same message, and so on.  Waves count *paths*: m copies of an edge into a
user and n edges out of it give m x n second-wave rows, and cycles and
self-loops are not excluded.

Counting never materialises the paths.  The multiset of edges is reduced
once to ``(user, subscriber, message) -> copies`` and per-(user, message)
counts; the number of paths reaching a user at hop h is carried as a
multiplicity, so every hop is a join of two sides with unique keys, and a
viral message's many rows are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.operators.latest import top_k_rows
from stockwave.session import save_table

PAIR = ["user_id", "message_id"]
WAVE_NAMES = {1: "FIRST", 2: "SECOND", 3: "THIRD"}


def roots(authors: DataFrame) -> DataFrame:
    """Cascade roots as (user_id, message_id), one row per authorship row."""
    return authors.select(F.col("author_id").alias("user_id"), "message_id")


def root_paths(authors: DataFrame) -> DataFrame:
    """Number of authorship rows per (author, message): the paths at hop 0."""
    return roots(authors).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("paths"))


def edge_copies(retweets: DataFrame) -> DataFrame:
    """Distinct non-NULL edges with their number of copies."""
    return (retweets.filter(F.col("subscriber_id").isNotNull())
            .groupBy("user_id", "subscriber_id", "message_id")
            .agg(F.count(F.lit(1)).alias("copies")))


def pair_retweets(retweets: DataFrame) -> DataFrame:
    """Per (user, message) with any row: non-NULL subscribers, not distinct."""
    return retweets.groupBy(*PAIR).agg(F.count("subscriber_id").alias("retweets"))


def next_paths(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Paths reaching each (subscriber, message) one hop further.

    The paths are written first: a side that comes straight from a table lets
    adaptive execution split a user and message with a huge share of the edges.
    """
    return (edges.join(save_table(paths, "paths"), PAIR, "inner")
            .groupBy(F.col("subscriber_id").alias("user_id"), "message_id")
            .agg(F.sum(F.col("copies") * F.col("paths")).alias("paths")))


def wave_counts(authors: DataFrame, retweets: DataFrame, waves: int = 2) -> dict[int, DataFrame]:
    """Counts of waves 1..``waves``: {hop: (user_id, message_id, number_retweets)}.

    Wave h credits the user at hop h-1; its count is that user's non-NULL
    retweets of the message times the number of paths reaching the user.
    """
    edges = edge_copies(retweets)
    pairs = pair_retweets(retweets)
    paths = root_paths(authors)
    out = {}
    for hop in range(1, waves + 1):
        out[hop] = (pairs.join(paths, PAIR, "inner")
                    .select(*PAIR, (F.col("retweets") * F.col("paths")).alias("number_retweets")))
        if hop < waves:
            paths = next_paths(edges, paths)
    return out


def retweet_counts(authors: DataFrame, retweets: DataFrame) -> DataFrame:
    """First- and second-wave counts, tagged with their wave."""
    counts = wave_counts(authors, retweets, 2)
    return (counts[1].select(F.lit("FIRST").alias("wave"), "*")
            .unionByName(counts[2].select(F.lit("SECOND").alias("wave"), "*")))


def first_wave(authors: DataFrame, retweets: DataFrame) -> DataFrame:
    """Edges leaving a message's author for that message, once per authorship match."""
    return (retweets.select("user_id", "subscriber_id", "message_id")
            .join(roots(authors), PAIR, "inner")
            .select("user_id", "subscriber_id", "message_id"))


def _replicate(df: DataFrame, times: str) -> DataFrame:
    """Each row of ``df`` repeated ``times`` times (a positive count)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(times)))).drop("_copy")


def second_wave(authors: DataFrame, retweets: DataFrame) -> DataFrame:
    """Edges leaving a first-wave subscriber for the same message, one row per path."""
    frontier = save_table(next_paths(edge_copies(retweets), root_paths(authors)), "frontier")
    rows = retweets.select("user_id", "subscriber_id", "message_id").join(frontier, PAIR, "inner")
    return _replicate(rows, "paths").select("user_id", "subscriber_id", "message_id")


def union_waves(authors: DataFrame, retweets: DataFrame) -> DataFrame:
    """First- and second-wave edges tagged with their wave, duplicates kept."""
    return (first_wave(authors, retweets).select(F.lit("FIRST").alias("wave"), "*")
            .unionByName(second_wave(authors, retweets).select(F.lit("SECOND").alias("wave"), "*")))


def ranking() -> list:
    """Most retweets first, ties broken by user id, then message id."""
    return [F.col("number_retweets").desc(), F.col("user_id").asc(), F.col("message_id").asc()]


def top_retweeted(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (user, message) pairs with most retweets per wave; ties by ids."""
    return top_k_rows(counts, ["wave"], ranking(), k)


BOARD_COLUMNS = ["wave", "user_id", "first_name", "last_name", "text", "number_retweets"]


def enrich_counts(counts: DataFrame, users: DataFrame, texts: DataFrame) -> DataFrame:
    """Counts with the user's name and the message text (inner lookups)."""
    return (counts.join(users.select("user_id", "first_name", "last_name"), "user_id", "inner")
            .join(texts.select("message_id", "text"), "message_id", "inner")
            .select(*BOARD_COLUMNS))


def leaderboard(counts: DataFrame, users: DataFrame, texts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` per wave, then names and text looked up, sorted.

    The cut comes before the lookups: a winner without a user or text row
    vanishes and is not replaced.  The winners are at most ``k`` rows per
    wave, so they are broadcast and the lookup tables are only scanned.
    """
    winners = F.broadcast(top_retweeted(counts, k))
    joined = (winners.join(users.select("user_id", "first_name", "last_name"), "user_id", "inner")
              .join(texts.select("message_id", "text"), "message_id", "inner"))
    return joined.orderBy(F.col("wave"), *ranking()).select(*BOARD_COLUMNS)


def self_retweets(retweets: DataFrame) -> DataFrame:
    """Rows in which a user retweeted from themselves (NULL never qualifies)."""
    return retweets.filter(F.col("user_id") == F.col("subscriber_id"))


def third_wave_counts(authors: DataFrame, retweets: DataFrame) -> DataFrame:
    """Onward retweets of second-wave retweeters, counted as paths."""
    return wave_counts(authors, retweets, 3)[3]


def top_users_by_wave(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` users per wave by retweets summed over their messages."""
    totals = counts.groupBy("wave", "user_id").agg(
        F.sum("number_retweets").alias("total_retweets"),
        F.count(F.lit(1)).alias("messages"))
    return top_k_rows(totals, ["wave"], [F.col("total_retweets").desc(), F.col("user_id").asc()], k)


def top_messages_per_author(counts: DataFrame, k: int = 3) -> DataFrame:
    """Each author's ``k`` most directly retweeted messages, with their rank."""
    first = counts.filter((F.col("wave") == "FIRST") & (F.col("number_retweets") > 0))
    ranked = top_k_rows(first, ["user_id"], [F.col("number_retweets").desc(), F.col("message_id").asc()],
                        k, rank_col="rank")
    return ranked.select("user_id", "message_id", "number_retweets", F.col("rank").cast("int"))


def second_wave_author_counts(authors: DataFrame, retweets: DataFrame) -> DataFrame:
    """Second-wave retweets credited to the author rather than the intermediate user."""
    first = (edge_copies(retweets).join(save_table(root_paths(authors), "paths"), PAIR, "inner")
             .select(F.col("user_id").alias("author_id"), F.col("subscriber_id").alias("user_id"),
                     "message_id", (F.col("copies") * F.col("paths")).alias("paths")))
    onward = first.join(save_table(pair_retweets(retweets), "pairs"), PAIR, "inner")
    return onward.groupBy("author_id", "message_id").agg(
        F.sum(F.col("paths") * F.col("retweets")).alias("second_wave_retweets"),
        F.count(F.lit(1)).alias("via_users"))


def time_to_kth_retweet(retweets: DataFrame, ks: tuple[int, ...] = (10, 100)) -> DataFrame:
    """Seconds from each message's first retweet to its k-th retweet (by time), per k.

    Only the first max(ks) rows per message are ranked, and the partial
    row-number limit keeps at most that many per message in every map task,
    so a viral message never sorts all of its rows in one task.  Rows with
    equal times are ordered by user, subscriber and arrival to make the
    choice deterministic; NULL when a message has fewer than k rows.
    """
    order = [F.col("retweeted_at").asc(), F.col("user_id").asc(), F.col("subscriber_id").asc_nulls_first(),
             F.col("received_at").asc()]
    ranked = top_k_rows(retweets.select("message_id", "retweeted_at", "user_id", "subscriber_id", "received_at"),
                        ["message_id"], order, max(ks), rank_col="_n")
    first = F.min("retweeted_at")
    aggs = [F.count(F.lit(1)).alias("retweets_ranked")]
    for k in ks:
        at_k = F.max(F.when(F.col("_n") == k, F.col("retweeted_at")))
        aggs.append(((F.unix_micros(at_k) - F.unix_micros(first)) / F.lit(1_000_000)).alias(f"seconds_to_{k}"))
    return ranked.groupBy("message_id").agg(first.alias("first_retweeted_at"), *aggs).drop("retweets_ranked")


def author_wave_ratio(authors: DataFrame, retweets: DataFrame) -> DataFrame:
    """Per author over all their messages: first-wave retweets, second-wave paths and their ratio."""
    first = wave_counts(authors, retweets, 1)[1].groupBy("user_id").agg(
        F.sum("number_retweets").alias("first_wave_retweets"))
    second = second_wave_author_counts(authors, retweets).groupBy(F.col("author_id").alias("user_id")).agg(
        F.sum("second_wave_retweets").alias("second_wave_retweets"))
    joined = first.join(second, "user_id", "left").fillna(0, ["second_wave_retweets"])
    return joined.select(F.col("user_id").alias("author_id"), "first_wave_retweets", "second_wave_retweets",
                         F.try_divide(F.col("second_wave_retweets").cast("double"),
                                      F.col("first_wave_retweets").cast("double")).alias("amplification"))
