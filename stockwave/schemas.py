"""Declared schemas of the warehouse-stock and retweet-cascade tables."""

from pyspark.sql import types as T

STOCK_POSITIONS = T.StructType([
    T.StructField("position_id", T.LongType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

STOCK_READINGS = T.StructType([
    T.StructField("position_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

READING_FEED = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TWEET_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("is_spam", T.BooleanType()),
])

TWEET_TEXTS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

TWEET_AUTHORS = T.StructType([
    T.StructField("author_id", T.LongType()),
    T.StructField("message_id", T.LongType()),
])

RETWEETS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("subscriber_id", T.LongType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("retweeted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

TABLES = {
    "stock_positions": STOCK_POSITIONS,
    "stock_readings": STOCK_READINGS,
    "reading_feed": READING_FEED,
    "tweet_users": TWEET_USERS,
    "tweet_texts": TWEET_TEXTS,
    "tweet_authors": TWEET_AUTHORS,
    "retweets": RETWEETS,
}

# Amounts are money-like quantities kept exact.
AMOUNT = T.DecimalType(18, 2)
