"""Per-message and per-user retweet statistics and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwave.operators.distinct import distinct_counts
from stockwave.operators.stock import utc_floor
from stockwave.session import save_table

RETWEET_COLUMNS = ["user_id", "subscriber_id", "message_id", "retweeted_at", "received_at"]


def message_retweet_totals(retweets: DataFrame) -> DataFrame:
    """Volume and timing of all retweets of each message, whatever the hop."""
    return retweets.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("retweets"),
        F.count_distinct("subscriber_id").alias("retweeters"),
        F.count_distinct("user_id").alias("spreaders"),
        F.min("retweeted_at").alias("first_retweeted_at"),
        F.max("retweeted_at").alias("last_retweeted_at"))


def distinct_reach_approx(retweets: DataFrame) -> DataFrame:
    """Distinct retweeters per message, exact for small audiences and within about 1% for large ones."""
    return distinct_counts(retweets, "message_id", F.col("subscriber_id"), "approx_retweeters")


def retweet_hourly_counts(retweets: DataFrame) -> DataFrame:
    """Hourly retweets of each message with a running total."""
    hourly = retweets.groupBy("message_id", utc_floor("retweeted_at", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("retweets"))
    w = Window.partitionBy("message_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("cumulative", F.sum("retweets").over(w))


def retweet_degree_histogram(retweets: DataFrame) -> DataFrame:
    """Users per power-of-two bucket of retweets triggered (non-NULL subscribers)."""
    degree = (retweets.groupBy("user_id").agg(F.count("subscriber_id").alias("degree"))
              .filter(F.col("degree") > 0))
    bucket = (F.length(F.bin("degree")) - 1).cast("int")
    return degree.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("users"),
        F.min("degree").alias("min_degree"),
        F.max("degree").alias("max_degree"))


def user_activity_summary(users: DataFrame, authors: DataFrame, retweets: DataFrame) -> DataFrame:
    """Per user: known, messages posted, retweets made and retweets triggered.

    Each source is aggregated on its own and the partial rows are unioned
    and summed by user: one shuffle per source, no wide joins.
    """
    zero = F.lit(0).cast("bigint")
    known = users.select("user_id").distinct().select(
        "user_id", F.lit(True).alias("known"), zero.alias("p"), zero.alias("m"), zero.alias("t"))
    posted = authors.groupBy(F.col("author_id").alias("user_id")).agg(
        F.count_distinct("message_id").alias("p")).select(
        "user_id", F.lit(False).alias("known"), "p", zero.alias("m"), zero.alias("t"))
    made = (retweets.filter(F.col("subscriber_id").isNotNull())
            .groupBy(F.col("subscriber_id").alias("user_id")).agg(F.count(F.lit(1)).alias("m"))
            .select("user_id", F.lit(False).alias("known"), zero.alias("p"), "m", zero.alias("t")))
    triggered = retweets.groupBy("user_id").agg(F.count("subscriber_id").alias("t")).select(
        "user_id", F.lit(False).alias("known"), zero.alias("p"), zero.alias("m"), "t")
    parts = known.unionByName(posted).unionByName(made).unionByName(triggered)
    return parts.groupBy("user_id").agg(
        F.max("known").alias("known"),
        F.sum("p").alias("messages_posted"),
        F.sum("m").alias("retweets_made"),
        F.sum("t").alias("retweets_triggered"))


def reciprocal_retweeters(retweets: DataFrame) -> DataFrame:
    """Pairs of distinct users who have each retweeted the other."""
    pairs = (retweets.filter(F.col("subscriber_id").isNotNull() & (F.col("subscriber_id") != F.col("user_id")))
             .groupBy(F.col("user_id").alias("a"), F.col("subscriber_id").alias("b"))
             .agg(F.count(F.lit(1)).alias("n")))
    forward = pairs.filter(F.col("a") < F.col("b")).select(
        F.col("a").alias("user_a"), F.col("b").alias("user_b"), F.col("n").alias("b_from_a"))
    backward = pairs.filter(F.col("a") > F.col("b")).select(
        F.col("b").alias("user_a"), F.col("a").alias("user_b"), F.col("n").alias("a_from_b"))
    return forward.join(backward, ["user_a", "user_b"], "inner")


def duplicate_retweets(retweets: DataFrame) -> DataFrame:
    """Distinct rows delivered at least twice, with their number of copies."""
    return (retweets.groupBy(*RETWEET_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def user_name_conflicts(users: DataFrame) -> DataFrame:
    """User ids that appear with more than one (first, last) name pair."""
    names = users.groupBy("user_id", "first_name", "last_name").agg(F.count(F.lit(1)).alias("n"))
    return (names.groupBy("user_id").agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
            .filter(F.col("versions") >= 2))


ORPHAN_REASONS = ["no_author", "no_text", "unknown_user", "unknown_subscriber"]


def orphan_retweets(retweets: DataFrame, authors: DataFrame, texts: DataFrame, users: DataFrame) -> DataFrame:
    """Retweet rows pointing at unknown messages or users, counted per reason.

    Each lookup is a left join against a written table of distinct keys, so
    repeated dimension rows don't multiply the retweets and a viral message's
    rows can be split over tasks.
    """
    spark = retweets.sparkSession
    author_ids = authors.select("message_id", F.lit(True).alias("_has_author"), F.lit(None).cast("boolean").alias("_has_text"))
    text_ids = texts.select("message_id", F.lit(None).cast("boolean").alias("_has_author"), F.lit(True).alias("_has_text"))
    message_ids = save_table(author_ids.unionByName(text_ids).groupBy("message_id").agg(
        F.max("_has_author").alias("_has_author"), F.max("_has_text").alias("_has_text")), "message-ids")
    user_ids = save_table(users.select("user_id").distinct(), "user-ids")
    flagged = (retweets.select("user_id", "subscriber_id", "message_id")
               .join(message_ids, "message_id", "left")
               .join(user_ids.withColumn("_known_user", F.lit(True)), "user_id", "left")
               .join(user_ids.select(F.col("user_id").alias("subscriber_id"))
                     .withColumn("_known_sub", F.lit(True)), "subscriber_id", "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("_has_author").isNull(), F.lit("no_author")),
        F.when(F.col("_has_text").isNull(), F.lit("no_text")),
        F.when(F.col("_known_user").isNull(), F.lit("unknown_user")),
        F.when(F.col("subscriber_id").isNotNull() & F.col("_known_sub").isNull(), F.lit("unknown_subscriber"))))
    counted = (flagged.select(F.explode(reasons).alias("reason"), "message_id")
               .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_distinct("message_id").alias("messages")))
    all_reasons = spark.createDataFrame([(r,) for r in ORPHAN_REASONS], "reason string")
    return (all_reasons.join(counted, "reason", "left")
            .select("reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")))


CHECK_NAMES = ["users_repeated_id", "texts_repeated_id", "authors_repeated_message", "authors_conflicting",
               "retweets_null_subscriber", "retweets_exact_repeats", "retweets_no_author",
               "retweets_unknown_user"]


def _check(name: str, df: DataFrame, value) -> DataFrame:
    return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations")


def published_dataset_checks(users: DataFrame, texts: DataFrame, authors: DataFrame,
                             retweets: DataFrame) -> DataFrame:
    """Key and reference violations of the four cascade tables, one row per check."""
    def repeated(df, key):
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)

    conflicting = (authors.groupBy("message_id").agg(F.count_distinct("author_id").alias("n"))
                   .filter(F.col("n") >= 2))
    copies = retweets.groupBy(*RETWEET_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    # Written before they are joined, so that adaptive execution can split a hot message or user.
    author_ids = save_table(authors.select("message_id").distinct(), "authored_messages")
    user_ids = save_table(users.select("user_id").distinct(), "known_users")
    no_author = retweets.select("message_id").join(author_ids, "message_id", "left_anti")
    known_sub = user_ids.select(F.col("user_id").alias("subscriber_id"), F.lit(True).alias("_ks"))
    unknown = (retweets.select("user_id", "subscriber_id")
               .join(user_ids.withColumn("_ku", F.lit(True)), "user_id", "left")
               .join(known_sub, "subscriber_id", "left")
               .filter(F.col("_ku").isNull() | (F.col("subscriber_id").isNotNull() & F.col("_ks").isNull())))
    parts = [
        _check("users_repeated_id", repeated(users, "user_id"), F.count(F.lit(1))),
        _check("texts_repeated_id", repeated(texts, "message_id"), F.count(F.lit(1))),
        _check("authors_repeated_message", repeated(authors, "message_id"), F.count(F.lit(1))),
        _check("authors_conflicting", conflicting, F.count(F.lit(1))),
        _check("retweets_null_subscriber", retweets.filter(F.col("subscriber_id").isNull()), F.count(F.lit(1))),
        _check("retweets_exact_repeats", copies, F.sum(F.col("n") - 1)),
        _check("retweets_no_author", no_author, F.count(F.lit(1))),
        _check("retweets_unknown_user", unknown, F.count(F.lit(1))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retweet_bursts(retweets: DataFrame, factor: float = 3.0, min_retweets: int = 10) -> DataFrame:
    """Hours in which a message's retweets jump above its recent rate.

    An hour is a burst when it has at least ``min_retweets`` retweets and
    more than ``factor`` times the message's average hourly retweets over
    the 24 preceding hours (hours without retweets count as zero).  The
    window runs over one message's hourly counts, at most one row per hour,
    so even a viral message's window stays small.
    """
    hourly = retweet_hourly_counts(retweets).select("message_id", "hour", "retweets")
    day_before = (Window.partitionBy("message_id").orderBy(F.unix_seconds("hour"))
                  .rangeBetween(-24 * 3600, -1))
    trailing = F.coalesce(F.sum("retweets").over(day_before), F.lit(0)) / F.lit(24.0)
    scored = hourly.withColumn("trailing_avg", trailing)
    return scored.filter((F.col("retweets") >= min_retweets)
                         & (F.col("retweets") > F.lit(factor) * F.col("trailing_avg")))
