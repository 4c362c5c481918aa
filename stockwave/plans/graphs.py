"""Graph jobs over the retweet edges: cascade reach and depth, influence, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwave.operators import graph
from stockwave.sources.tables import read_table


def cascade_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.cascade_reach(read_table(spark, data_dir, "tweet_authors"), read_table(spark, data_dir, "retweets"))


def cascade_depth_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.cascade_depth_stats(cascade_reach_job(spark, data_dir))


def user_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.user_pagerank(read_table(spark, data_dir, "retweets"))


def retweet_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.retweet_components(read_table(spark, data_dir, "retweets"))


CASCADE_REACH_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT message_id, user_id AS src, subscriber_id AS dst FROM retweets
  WHERE subscriber_id IS NOT NULL AND subscriber_id <> user_id
), walk(message_id, user_id, hop) USING KEY (message_id, user_id) AS (
  SELECT DISTINCT message_id, author_id, 0 FROM tweet_authors
  UNION
  SELECT e.message_id, e.dst, MIN(w.hop) + 1 FROM walk w
  JOIN e ON e.message_id = w.message_id AND e.src = w.user_id
  LEFT JOIN recurring.walk old ON old.message_id = e.message_id AND old.user_id = e.dst
  WHERE old.user_id IS NULL OR old.hop > w.hop + 1
  GROUP BY e.message_id, e.dst
)
SELECT message_id, user_id, CAST(hop AS INTEGER) AS hop FROM walk
"""

CASCADE_DEPTH_STATS_SQL = f"""
WITH reach AS ({CASCADE_REACH_SQL})
SELECT message_id, COUNT(*) FILTER (WHERE hop >= 1) AS reached_users, CAST(MAX(hop) AS INTEGER) AS max_hop,
       COUNT(*) FILTER (WHERE hop = 1) AS first_wave_users, COUNT(*) FILTER (WHERE hop = 2) AS second_wave_users,
       COUNT(*) FILTER (WHERE hop >= 3) AS deeper_users
FROM reach GROUP BY message_id
"""
