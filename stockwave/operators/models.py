"""Learned jobs on Spark MLlib: cascade size, spam accounts, stock forecasts.

Features are built with DataFrame aggregations (one row per message, user
or position), so the model fitting sees compact feature rows and the raw
tables are only scanned and shuffled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwave.operators.stock import daily_closing_stock, utc_day
from stockwave.session import save_table

# --- cascade size from the first hour ----------------------------------------

TRAIN_BEFORE = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
_EARLY_FEATURES = ["l_early", "l_spreaders", "l_retweeters", "l_first10", "l_span", "hour"]


def early_features(retweets: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Per message: start, total rows, and features of the rows in its first hour only."""
    start = save_table(retweets.groupBy("message_id").agg(
        F.min("retweeted_at").alias("start"), F.count(F.lit(1)).alias("total")), "message-starts")
    rows = retweets.join(start.select("message_id", "start"), "message_id", "inner")
    age = F.unix_micros("retweeted_at") - F.unix_micros("start")
    early = rows.filter(age < window_seconds * 1_000_000).groupBy("message_id").agg(
        F.count(F.lit(1)).alias("early_retweets"),
        F.count_distinct("user_id").alias("spreaders"),
        F.count_distinct("subscriber_id").alias("retweeters"),
        F.count(F.when(age < 600 * 1_000_000, 1)).alias("first10"),
        (F.max(age) / F.lit(1e6)).alias("span"))
    feats = start.join(early, "message_id", "inner")
    return feats.select(
        "message_id", "start", "total", "early_retweets",
        F.log1p("early_retweets").alias("l_early"), F.log1p("spreaders").alias("l_spreaders"),
        F.log1p("retweeters").alias("l_retweeters"), F.log1p("first10").alias("l_first10"),
        F.log1p("span").alias("l_span"), F.hour(F.col("start")).cast("double").alias("hour"),
        F.log1p("total").alias("label"))


def cascade_size_prediction(retweets: DataFrame, train_before=TRAIN_BEFORE) -> DataFrame:
    """Predicted total retweets of messages that start on or after ``train_before``.

    A gradient-boosted regression of ln(1 + total) on first-hour features,
    fitted on messages that started earlier.
    """
    feats = save_table(early_features(retweets), "early-features")
    assembler = VectorAssembler(inputCols=_EARLY_FEATURES, outputCol="features")
    train = assembler.transform(feats.filter(F.col("start") < F.lit(train_before)))
    scored = assembler.transform(feats.filter(F.col("start") >= F.lit(train_before)))
    if train.limit(1).count() == 0:
        # Nothing to learn from: the first-hour count is the only estimate.
        return scored.select("message_id", "early_retweets",
                             F.col("early_retweets").cast("double").alias("predicted_retweets"))
    model = GBTRegressor(maxIter=40, maxDepth=4, stepSize=0.1, seed=7, lossType="absolute").fit(train)
    pred = model.transform(scored)
    predicted = F.greatest(F.expm1("prediction"), F.col("early_retweets").cast("double"))
    return pred.select("message_id", "early_retweets", predicted.alias("predicted_retweets"))


# --- spam accounts -----------------------------------------------------------

_SPAM_FEATURES = ["digits_first", "digits_last", "len_first", "len_last", "upper_only", "lower_only",
                  "non_ascii", "null_name", "versions", "l_posted", "l_made", "l_triggered",
                  "l_sources", "l_messages_rt", "l_spread_msgs"]


def user_features(users: DataFrame, authors: DataFrame, retweets: DataFrame) -> DataFrame:
    """One feature row per distinct user id of the directory: names and behaviour."""
    fn, ln = F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit(""))
    name = users.select(
        "user_id",
        F.length(F.regexp_replace(fn, "[^0-9]", "")).alias("d_first"),
        F.length(F.regexp_replace(ln, "[^0-9]", "")).alias("d_last"),
        F.length(fn).alias("l_first"), F.length(ln).alias("l_last"),
        ((fn == F.upper(fn)) & (fn != F.lower(fn))).cast("int").alias("up"),
        ((fn == F.lower(fn)) & (fn != F.upper(fn))).cast("int").alias("low"),
        fn.rlike("[^\\x00-\\x7F]").cast("int").alias("na"),
        (F.col("first_name").isNull() | F.col("last_name").isNull()).cast("int").alias("nul"))
    names = name.groupBy("user_id").agg(
        F.max("d_first").alias("digits_first"), F.max("d_last").alias("digits_last"),
        F.max("l_first").alias("len_first"), F.max("l_last").alias("len_last"),
        F.max("up").alias("upper_only"), F.max("low").alias("lower_only"),
        F.max("na").alias("non_ascii"), F.max("nul").alias("null_name"),
        F.count(F.lit(1)).alias("versions"))
    posted = authors.groupBy(F.col("author_id").alias("user_id")).agg(
        F.count_distinct("message_id").alias("posted"))
    made = (retweets.filter(F.col("subscriber_id").isNotNull())
            .groupBy(F.col("subscriber_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("made"), F.count_distinct("user_id").alias("sources"),
                 F.count_distinct("message_id").alias("messages_rt")))
    triggered = retweets.groupBy("user_id").agg(
        F.count("subscriber_id").alias("triggered"), F.count_distinct("message_id").alias("spread_msgs"))
    feats = (names.join(posted, "user_id", "left").join(made, "user_id", "left")
             .join(triggered, "user_id", "left").fillna(0))
    return feats.select(
        "user_id", *[F.col(c).cast("double") for c in _SPAM_FEATURES[:9]],
        F.log1p("posted").alias("l_posted"), F.log1p("made").alias("l_made"),
        F.log1p("triggered").alias("l_triggered"), F.log1p("sources").alias("l_sources"),
        F.log1p("messages_rt").alias("l_messages_rt"), F.log1p("spread_msgs").alias("l_spread_msgs"))


def spam_labels(users: DataFrame) -> DataFrame:
    """Spam labels per user id; ids labelled both ways are left unlabelled."""
    return (users.filter(F.col("is_spam").isNotNull()).groupBy("user_id")
            .agg(F.min(F.col("is_spam").cast("int")).alias("lo"), F.max(F.col("is_spam").cast("int")).alias("hi"))
            .filter(F.col("lo") == F.col("hi")).select("user_id", F.col("hi").cast("double").alias("label")))


def is_held_out(user_id) -> F.Column:
    """Labelled users kept out of training for evaluation: ids divisible by 5."""
    return (F.col(user_id) % 5) == 0 if isinstance(user_id, str) else (user_id % 5) == 0


def spam_account_scores(users: DataFrame, authors: DataFrame, retweets: DataFrame) -> DataFrame:
    """Spam likelihood in [0, 1] for every user, from a boosted-tree classifier."""
    feats = VectorAssembler(inputCols=_SPAM_FEATURES, outputCol="features").transform(
        user_features(users, authors, retweets))
    train = feats.join(spam_labels(users), "user_id", "inner").filter(~is_held_out("user_id"))
    classes = train.agg(F.count_distinct("label").alias("k"), F.avg("label").alias("rate")).first()
    if classes["k"] < 2:
        # One class only (or no labels): every user gets the observed spam rate.
        rate = float(classes["rate"]) if classes["rate"] is not None else 0.0
        return feats.select("user_id", F.lit(rate).alias("spam_score"))
    model = GBTClassifier(maxIter=40, maxDepth=4, seed=11).fit(train)
    scored = model.transform(feats)
    return scored.select("user_id", vector_to_array("probability")[1].alias("spam_score"))


# --- next-day closing stock --------------------------------------------------

def closing_history(readings: DataFrame) -> DataFrame:
    """Non-NULL daily closing amounts per position with the previous two closes."""
    close = (daily_closing_stock(readings).filter(F.col("closing_amount").isNotNull())
             .select("position_id", "day", F.col("closing_amount").cast("double").alias("y")))
    w = Window.partitionBy("position_id").orderBy("day")
    return (close.withColumn("prev1", F.lag("y", 1).over(w))
            .withColumn("prev2", F.lag("y", 2).over(w))
            .withColumn("idx", F.row_number().over(w))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("position_id"))))


def stock_level_forecast(readings: DataFrame, validation_days: int = 3, margin: float = 0.1) -> DataFrame:
    """Closing stock forecast for the day after each position's last reading day.

    Two candidates are scored on each position's last ``validation_days``
    transitions: repeating the last close, and a robust linear model of the
    next close on the last close and its trend, fitted on all earlier
    transitions.  The model forecasts only when it beats repeating the last
    close by ``margin``; stock levels are close to a random walk, so the
    plain repeat usually stays.
    """
    hist = closing_history(readings)
    pairs = hist.filter(F.col("prev2").isNotNull()).select(
        "position_id", "idx", "n", "y", "prev1", "prev2", (F.col("prev1") - F.col("prev2")).alias("trend"))
    assembler = VectorAssembler(inputCols=["prev1", "trend"], outputCol="features")
    held_back = F.col("idx") > F.col("n") - validation_days
    fit_rows = assembler.transform(pairs.filter(~held_back))
    check_rows = assembler.transform(pairs.filter(held_back))
    use_model = False
    model = None
    if fit_rows.limit(1).count() > 0 and check_rows.limit(1).count() > 0:
        # Huber loss keeps rare absurd readings from steering the fit.
        model = LinearRegression(labelCol="y", loss="huber", regParam=0.0).fit(fit_rows)
        errors = model.transform(check_rows).agg(
            F.avg(F.abs(F.col("prediction") - F.col("y"))).alias("model"),
            F.avg(F.abs(F.col("prev1") - F.col("y"))).alias("naive")).first()
        use_model = errors["model"] is not None and errors["model"] < (1.0 - margin) * errors["naive"]
    last_day = (readings.filter(F.col("position_id").isNotNull() & F.col("event_time").isNotNull())
                .groupBy("position_id").agg(F.max(utc_day("event_time")).alias("last_day")))
    latest = (hist.filter(F.col("idx") == F.col("n"))
              .select("position_id", F.col("y").alias("prev1"), (F.col("y") - F.coalesce("prev1", "y")).alias("trend")))
    if use_model:
        latest = model.transform(assembler.transform(latest)).withColumnRenamed("prediction", "forecast_amount")
    else:
        latest = latest.withColumn("forecast_amount", F.col("prev1"))
    return (latest.join(last_day, "position_id", "inner")
            .select("position_id", F.date_add("last_day", 1).alias("forecast_day"),
                    F.col("forecast_amount").cast("double")))
