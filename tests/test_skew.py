"""Jobs on generated tables where one key holds a third of all rows.

The tables are made up for the test: position 7 has a third of the
readings, message 1 a third of the retweets, and user 1 (its author) and
user 2 (a first-wave retweeter) send most of them.
"""

import pytest
from pyspark.sql import functions as F

from stockwave.operators import cascade, retweet_stats
from stockwave.operators.graph import passed_credit, weighted_links
from stockwave.operators.similarity import near_duplicate_texts
from stockwave.plans import cascades as cj
from stockwave.plans import graphs as gj
from stockwave.plans import inventory as inv
from stockwave.session import new_run_path
from stockwave.sources.tables import read_table

from table_checks import assert_matches_sql

N = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    root = new_run_path(spark, "skewed-tables")
    ids = spark.range(N)
    hot = F.col("id") % 3 == 0
    readings = ids.select(
        F.when(hot, F.lit(7)).otherwise(F.col("id") % 997 + 1).cast("bigint").alias("position_id"),
        F.when(F.col("id") % 53 == 0, F.lit(None)).otherwise((F.col("id") % 1000) / 10).cast("decimal(18,2)")
        .alias("amount"),
        F.when(F.col("id") % 61 == 0, F.lit(None))
        .otherwise(F.timestamp_seconds(F.lit(1_770_000_000) + (F.col("id") % 5000) * 60)).alias("event_time"),
        F.timestamp_seconds(F.lit(1_770_000_000) + F.col("id") * 30).alias("received_at"))
    positions = spark.range(1, 1001).select(
        F.col("id").alias("position_id"), F.concat(F.lit("WH-"), (F.col("id") % 7).cast("string")).alias("warehouse"),
        F.concat(F.lit("SKU-"), (F.col("id") % 3).cast("string")).alias("product"),
        F.timestamp_seconds(F.lit(1_760_000_000)).alias("event_time"))
    retweets = ids.select(
        F.when(hot, F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.lit(2)))
        .otherwise(F.col("id") % 500 + 3).cast("bigint").alias("user_id"),
        F.when(F.col("id") % 71 == 0, F.lit(None)).otherwise(F.col("id") % 900 + 2).cast("bigint").alias("subscriber_id"),
        F.when(hot, F.lit(1)).otherwise(F.col("id") % 400 + 2).cast("bigint").alias("message_id"),
        F.timestamp_seconds(F.lit(1_770_000_000) + F.col("id")).alias("retweeted_at"),
        F.timestamp_seconds(F.lit(1_770_000_100) + F.col("id")).alias("received_at"))
    authors = spark.range(1, 402).select((F.col("id") % 500 + 1).alias("author_id"), F.col("id").alias("message_id"))
    users = spark.range(1, 950).select(F.col("id").alias("user_id"), F.concat(F.lit("F"), F.col("id").cast("string"))
                                       .alias("first_name"), F.lit("L").alias("last_name"),
                                       F.lit(None).cast("boolean").alias("is_spam"))
    texts = spark.range(1, 402).select(F.col("id").alias("message_id"), F.concat(F.lit("t"), F.col("id").cast("string"))
                                       .alias("text"))
    for name, df in [("stock_readings", readings), ("stock_positions", positions), ("retweets", retweets),
                     ("tweet_authors", authors), ("tweet_users", users), ("tweet_texts", texts)]:
        df.write.parquet(f"{root}/{name}.parquet")
    return root.replace("file:", "")


CASES = [
    (inv.current_stock_job, inv.CURRENT_STOCK_SQL),
    (inv.amount_stats_job, inv.AMOUNT_STATS_SQL),
    (inv.reading_deltas_job, inv.READING_DELTAS_SQL),
    (inv.daily_closing_stock_job, inv.DAILY_CLOSING_STOCK_SQL),
    (inv.latest_reading_ties_job, inv.LATEST_READING_TIES_SQL),
    (cj.retweet_counts_job, cj.RETWEET_COUNTS_SQL),
    (cj.second_wave_job, cj.SECOND_WAVE_SQL),
    (cj.retweet_leaderboard_job, cj.RETWEET_LEADERBOARD_SQL),
    (cj.second_wave_author_counts_job, cj.SECOND_WAVE_AUTHOR_COUNTS_SQL),
    (cj.time_to_kth_retweet_job, cj.TIME_TO_KTH_RETWEET_SQL),
    (gj.cascade_reach_job, gj.CASCADE_REACH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_keys(spark, skewed, job, sql):
    assert_matches_sql(job(spark, skewed), skewed, sql)


@pytest.fixture
def small_partitions(spark):
    """Joins that never broadcast, and partitions that count as large from a few kilobytes on."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _final_plan(df) -> str:
    """The plan as adaptive execution left it after running."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("operator,names", [
    (cascade.first_wave, ["tweet_authors", "retweets"]),
    (cascade.second_wave, ["tweet_authors", "retweets"]),
    (retweet_stats.published_dataset_checks, ["tweet_users", "tweet_texts", "tweet_authors", "retweets"]),
], ids=lambda case: getattr(case, "__name__", ""))
def test_hot_keys_are_split(spark, skewed, small_partitions, operator, names):
    assert "skew=true" in _final_plan(operator(*[read_table(spark, skewed, n) for n in names]))


def test_shingles_of_most_texts_are_split(spark, small_partitions):
    # Made up for the test: every text ends with the same words, and two long ones differ in their last word.
    signed = spark.range(20_000).repartition(8).select(F.col("id").alias("message_id"), F.concat_ws(
        " ", F.sha2(F.col("id").cast("string"), 256), F.md5(F.col("id").cast("string")), F.lit("sent from my phone"))
        .alias("text"))
    long = " ".join(f"word{i}" for i in range(60))
    pair = spark.createDataFrame([(-1, f"{long} sent"), (-2, f"{long} kept")], "message_id bigint, text string")
    found = near_duplicate_texts(signed.unionByName(pair))
    assert "skew=true" in _final_plan(found)
    assert found.count() == 1


def test_links_stay_in_place(spark, small_partitions):
    """Only ranks are shuffled to the links, and a source with many links has them in parts."""
    retweets = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 500 + 2).cast("bigint").alias("subscriber_id"),
        (F.col("id") + 1000).alias("user_id"))
    links, sources = weighted_links(retweets, part_edges=100)
    assert sources.filter("src = 1").first()["parts"] == 20
    assert links.groupBy("src", "part").count().agg(F.max("count")).first()[0] < 200
    credit = passed_credit(links, sources.select(F.col("src").alias("id"), "parts", F.lit(1.0).alias("rank")))
    plan = credit._jdf.queryExecution().executedPlan().toString()
    join = plan[plan.index("SortMergeJoin"):]
    assert join.count("Exchange") == 1 and join.index("Bucketed: true") < join.index("Exchange")
    assert credit.agg(F.sum("c")).first()[0] == pytest.approx(sources.count())
