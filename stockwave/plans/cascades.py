"""Retweet-cascade jobs: each reads the cascade tables from a data folder.

The ``*_SQL`` constants state each result in SQL over the same tables; the
tests compare the jobs with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.operators import cascade as cas
from stockwave.operators import retweet_stats as rs
from stockwave.session import new_run_path, save_table
from stockwave.sources.avro import publish_datasets, read_avro
from stockwave.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    return read_table(spark, data_dir, name, declared)


def first_wave_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.first_wave(_t(spark, data_dir, "tweet_authors"), _t(spark, data_dir, "retweets"))


def second_wave_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.second_wave(_t(spark, data_dir, "tweet_authors"), _t(spark, data_dir, "retweets"))


def union_waves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.union_waves(_t(spark, data_dir, "tweet_authors"), _t(spark, data_dir, "retweets"))


def tag_first_wave_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-wave edges with the constant wave label appended."""
    return first_wave_job(spark, data_dir).withColumn("wave", F.lit("FIRST"))


def retweet_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.retweet_counts(_t(spark, data_dir, "tweet_authors"), _t(spark, data_dir, "retweets"))


def top_retweeted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.top_retweeted(retweet_counts_job(spark, data_dir))


def enrich_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.enrich_counts(retweet_counts_job(spark, data_dir),
                             _t(spark, data_dir, "tweet_users"), _t(spark, data_dir, "tweet_texts"))


def _leaderboard(t: dict[str, DataFrame], waves: tuple[int, ...], k: int = 10) -> DataFrame:
    counts = cas.wave_counts(t["tweet_authors"], t["retweets"], max(waves))
    tagged = [counts[hop].select(F.lit(cas.WAVE_NAMES[hop]).alias("wave"), "*") for hop in waves]
    return cas.leaderboard(reduce(DataFrame.unionByName, tagged), t["tweet_users"], t["tweet_texts"], k)


CASCADE_TABLES = ("tweet_users", "tweet_texts", "tweet_authors", "retweets")


def _board(spark: SparkSession, data_dir: str, waves: tuple[int, ...]) -> DataFrame:
    """Leaderboard of the given waves, reading the tables with their stored schemas."""
    return _leaderboard({name: _t(spark, data_dir, name, declared=False) for name in CASCADE_TABLES}, waves)


def leaderboard_from_datasets(spark: SparkSession, paths: dict[str, str], waves: tuple[int, ...] = (1, 2),
                              k: int = 10) -> DataFrame:
    """Leaderboard read straight from published Avro datasets.

    ``paths`` names the folders of ``tweet_users``, ``tweet_texts``,
    ``tweet_authors`` and ``retweets``, as written by publishing.
    """
    return _leaderboard({name: read_avro(spark, path) for name, path in paths.items()}, waves, k)


def leaderboard_from_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-wave leaderboard over Avro datasets, published from the stored tables first."""
    tables = {name: _t(spark, data_dir, name, declared=False) for name in CASCADE_TABLES}
    return leaderboard_from_datasets(spark, publish_datasets(tables, new_run_path(spark, "leaderboard-datasets")))


def retweet_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten (user, message) pairs of the first and second waves, named and sorted."""
    return _board(spark, data_dir, (1, 2))


def first_wave_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten (author, message) pairs by direct retweets, with names and text."""
    return _board(spark, data_dir, (1,))


def second_wave_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten (first-wave retweeter, message) pairs by onward retweets, with names and text."""
    return _board(spark, data_dir, (2,))


def self_retweets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.self_retweets(_t(spark, data_dir, "retweets"))


def third_wave_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.third_wave_counts(_t(spark, data_dir, "tweet_authors"), _t(spark, data_dir, "retweets"))


def top_users_by_wave_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.top_users_by_wave(retweet_counts_job(spark, data_dir))


def top_messages_per_author_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.top_messages_per_author(retweet_counts_job(spark, data_dir))


def second_wave_author_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.second_wave_author_counts(_t(spark, data_dir, "tweet_authors"), _t(spark, data_dir, "retweets"))


def time_to_kth_retweet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.time_to_kth_retweet(_t(spark, data_dir, "retweets"))


def author_wave_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cas.author_wave_ratio(_t(spark, data_dir, "tweet_authors"), _t(spark, data_dir, "retweets"))


def message_retweet_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.message_retweet_totals(_t(spark, data_dir, "retweets"))


def distinct_reach_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.distinct_reach_approx(_t(spark, data_dir, "retweets"))


def retweet_hourly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.retweet_hourly_counts(_t(spark, data_dir, "retweets"))


def retweet_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a message's retweets exceed three times its trailing-day hourly average."""
    return rs.retweet_bursts(_t(spark, data_dir, "retweets"))


def retweet_degree_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.retweet_degree_histogram(_t(spark, data_dir, "retweets"))


def user_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.user_activity_summary(_t(spark, data_dir, "tweet_users"), _t(spark, data_dir, "tweet_authors"),
                                    _t(spark, data_dir, "retweets"))


def reciprocal_retweeters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.reciprocal_retweeters(_t(spark, data_dir, "retweets"))


def duplicate_retweets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.duplicate_retweets(_t(spark, data_dir, "retweets"))


def user_name_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.user_name_conflicts(_t(spark, data_dir, "tweet_users"))


def orphan_retweets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.orphan_retweets(_t(spark, data_dir, "retweets"), _t(spark, data_dir, "tweet_authors"),
                              _t(spark, data_dir, "tweet_texts"), _t(spark, data_dir, "tweet_users"))


def published_dataset_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of the four cascade tables, written as a table."""
    report = rs.published_dataset_checks(_t(spark, data_dir, "tweet_users"), _t(spark, data_dir, "tweet_texts"),
                                         _t(spark, data_dir, "tweet_authors"), _t(spark, data_dir, "retweets"))
    return save_table(report, "published_dataset_checks")


# --- Results stated in SQL over the same tables -----------------------------

WAVES_CTE = """
WITH hop1 AS (
  SELECT r.user_id, r.subscriber_id, r.message_id FROM retweets r
  JOIN tweet_authors a ON r.user_id = a.author_id AND r.message_id = a.message_id
), hop2 AS (
  SELECT r.user_id, r.subscriber_id, r.message_id FROM retweets r
  JOIN hop1 h ON r.user_id = h.subscriber_id AND r.message_id = h.message_id
), waves AS (
  SELECT 'FIRST' AS wave, * FROM hop1 UNION ALL SELECT 'SECOND' AS wave, * FROM hop2
), counts AS (
  SELECT wave, user_id, message_id, COUNT(subscriber_id) AS number_retweets
  FROM waves GROUP BY wave, user_id, message_id
), winners AS (
  SELECT * FROM counts QUALIFY ROW_NUMBER() OVER (
    PARTITION BY wave ORDER BY number_retweets DESC, user_id, message_id) <= 10
), board AS (
  SELECT w.wave, w.user_id, u.first_name, u.last_name, t.text, w.number_retweets, w.message_id
  FROM winners w JOIN tweet_users u ON w.user_id = u.user_id
  JOIN tweet_texts t ON w.message_id = t.message_id
)
"""

FIRST_WAVE_SQL = WAVES_CTE + "SELECT * FROM hop1"
SECOND_WAVE_SQL = WAVES_CTE + "SELECT * FROM hop2"
UNION_WAVES_SQL = WAVES_CTE + "SELECT * FROM waves"
TAG_FIRST_WAVE_SQL = WAVES_CTE + "SELECT *, 'FIRST' AS wave FROM hop1"
RETWEET_COUNTS_SQL = WAVES_CTE + "SELECT * FROM counts"
TOP_RETWEETED_SQL = WAVES_CTE + "SELECT * FROM winners"
ENRICH_COUNTS_SQL = WAVES_CTE + """
SELECT c.wave, c.user_id, u.first_name, u.last_name, t.text, c.number_retweets
FROM counts c JOIN tweet_users u ON c.user_id = u.user_id JOIN tweet_texts t ON c.message_id = t.message_id
"""
RETWEET_LEADERBOARD_SQL = WAVES_CTE + """
SELECT wave, user_id, first_name, last_name, text, number_retweets FROM board
ORDER BY wave, number_retweets DESC, user_id, message_id
"""
FIRST_WAVE_LEADERBOARD_SQL = WAVES_CTE + """
SELECT wave, user_id, first_name, last_name, text, number_retweets FROM board WHERE wave = 'FIRST'
ORDER BY number_retweets DESC, user_id, message_id
"""
SECOND_WAVE_LEADERBOARD_SQL = WAVES_CTE + """
SELECT wave, user_id, first_name, last_name, text, number_retweets FROM board WHERE wave = 'SECOND'
ORDER BY number_retweets DESC, user_id, message_id
"""

SELF_RETWEETS_SQL = "SELECT * FROM retweets WHERE user_id = subscriber_id"

THIRD_WAVE_COUNTS_SQL = WAVES_CTE + """
SELECT r.user_id, r.message_id, COUNT(r.subscriber_id) AS number_retweets
FROM retweets r JOIN hop2 s ON r.user_id = s.subscriber_id AND r.message_id = s.message_id
GROUP BY r.user_id, r.message_id
"""

TOP_USERS_BY_WAVE_SQL = WAVES_CTE + """
SELECT wave, user_id, SUM(number_retweets) AS total_retweets, COUNT(DISTINCT message_id) AS messages
FROM counts GROUP BY wave, user_id
QUALIFY ROW_NUMBER() OVER (PARTITION BY wave ORDER BY SUM(number_retweets) DESC, user_id) <= 10
"""

TOP_MESSAGES_PER_AUTHOR_SQL = WAVES_CTE + """
SELECT user_id, message_id, number_retweets, CAST(rk AS INTEGER) AS rank FROM (
  SELECT user_id, message_id, number_retweets,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY number_retweets DESC, message_id) AS rk
  FROM counts WHERE wave = 'FIRST' AND number_retweets > 0
) WHERE rk <= 3
"""

SECOND_WAVE_AUTHOR_COUNTS_SQL = WAVES_CTE + """
SELECT f.user_id AS author_id, f.message_id, COUNT(r.subscriber_id) AS second_wave_retweets,
       COUNT(DISTINCT r.user_id) AS via_users
FROM hop1 f JOIN retweets r ON r.user_id = f.subscriber_id AND r.message_id = f.message_id
GROUP BY f.user_id, f.message_id
"""

MESSAGE_RETWEET_TOTALS_SQL = """
SELECT message_id, COUNT(*) AS retweets, COUNT(DISTINCT subscriber_id) AS retweeters,
       COUNT(DISTINCT user_id) AS spreaders, MIN(retweeted_at) AS first_retweeted_at,
       MAX(retweeted_at) AS last_retweeted_at
FROM retweets GROUP BY message_id
"""

RETWEET_HOURLY_COUNTS_SQL = """
WITH h AS (
  SELECT message_id, date_trunc('hour', timezone('UTC', retweeted_at)) AS hour, COUNT(*) AS retweets
  FROM retweets GROUP BY 1, 2
)
SELECT message_id, timezone('UTC', hour) AS hour, retweets,
       SUM(retweets) OVER (PARTITION BY message_id ORDER BY hour) AS cumulative
FROM h
"""

RETWEET_DEGREE_HISTOGRAM_SQL = """
WITH d AS (
  SELECT user_id, COUNT(subscriber_id) AS degree FROM retweets GROUP BY user_id HAVING COUNT(subscriber_id) > 0
)
SELECT CAST(FLOOR(LOG2(degree) + 1e-9) AS INTEGER) AS bucket, COUNT(*) AS users,
       MIN(degree) AS min_degree, MAX(degree) AS max_degree
FROM d GROUP BY 1
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH ids AS (
  SELECT user_id FROM tweet_users UNION SELECT author_id FROM tweet_authors
  UNION SELECT user_id FROM retweets UNION SELECT subscriber_id FROM retweets WHERE subscriber_id IS NOT NULL
)
SELECT ids.user_id,
       EXISTS (SELECT 1 FROM tweet_users u WHERE u.user_id = ids.user_id) AS known,
       (SELECT COUNT(DISTINCT message_id) FROM tweet_authors a WHERE a.author_id = ids.user_id) AS messages_posted,
       (SELECT COUNT(*) FROM retweets r WHERE r.subscriber_id = ids.user_id) AS retweets_made,
       (SELECT COUNT(subscriber_id) FROM retweets r WHERE r.user_id = ids.user_id) AS retweets_triggered
FROM ids
"""

RECIPROCAL_RETWEETERS_SQL = """
WITH p AS (
  SELECT user_id AS a, subscriber_id AS b, COUNT(*) AS n FROM retweets
  WHERE subscriber_id IS NOT NULL AND subscriber_id <> user_id GROUP BY 1, 2
)
SELECT x.a AS user_a, x.b AS user_b, x.n AS b_from_a, y.n AS a_from_b
FROM p x JOIN p y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b
"""

DUPLICATE_RETWEETS_SQL = """
SELECT user_id, subscriber_id, message_id, retweeted_at, received_at, COUNT(*) AS copies
FROM retweets GROUP BY ALL HAVING COUNT(*) >= 2
"""

USER_NAME_CONFLICTS_SQL = """
SELECT user_id, COUNT(DISTINCT (first_name, last_name)) AS versions, COUNT(*) AS rows
FROM tweet_users GROUP BY user_id HAVING COUNT(DISTINCT (first_name, last_name)) >= 2
"""

ORPHAN_RETWEETS_SQL = """
WITH f AS (
  SELECT r.message_id,
    NOT EXISTS (SELECT 1 FROM tweet_authors a WHERE a.message_id = r.message_id) AS no_author,
    NOT EXISTS (SELECT 1 FROM tweet_texts t WHERE t.message_id = r.message_id) AS no_text,
    NOT EXISTS (SELECT 1 FROM tweet_users u WHERE u.user_id = r.user_id) AS unknown_user,
    r.subscriber_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM tweet_users u WHERE u.user_id = r.subscriber_id) AS unknown_subscriber
  FROM retweets r
)
SELECT 'no_author' AS reason, COUNT(*) FILTER (WHERE no_author) AS rows,
       COUNT(DISTINCT message_id) FILTER (WHERE no_author) AS messages FROM f
UNION ALL SELECT 'no_text', COUNT(*) FILTER (WHERE no_text), COUNT(DISTINCT message_id) FILTER (WHERE no_text) FROM f
UNION ALL SELECT 'unknown_user', COUNT(*) FILTER (WHERE unknown_user),
       COUNT(DISTINCT message_id) FILTER (WHERE unknown_user) FROM f
UNION ALL SELECT 'unknown_subscriber', COUNT(*) FILTER (WHERE unknown_subscriber),
       COUNT(DISTINCT message_id) FILTER (WHERE unknown_subscriber) FROM f
"""

PUBLISHED_DATASET_CHECKS_SQL = """
SELECT 'users_repeated_id' AS check_name,
  (SELECT COUNT(*) FROM (SELECT user_id FROM tweet_users GROUP BY 1 HAVING COUNT(*) > 1)) AS violations
UNION ALL SELECT 'texts_repeated_id',
  (SELECT COUNT(*) FROM (SELECT message_id FROM tweet_texts GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'authors_repeated_message',
  (SELECT COUNT(*) FROM (SELECT message_id FROM tweet_authors GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'authors_conflicting',
  (SELECT COUNT(*) FROM (SELECT message_id FROM tweet_authors GROUP BY 1 HAVING COUNT(DISTINCT author_id) >= 2))
UNION ALL SELECT 'retweets_null_subscriber', (SELECT COUNT(*) FROM retweets WHERE subscriber_id IS NULL)
UNION ALL SELECT 'retweets_exact_repeats',
  (SELECT COUNT(*) FROM retweets) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM retweets))
UNION ALL SELECT 'retweets_no_author',
  (SELECT COUNT(*) FROM retweets r WHERE NOT EXISTS (SELECT 1 FROM tweet_authors a WHERE a.message_id = r.message_id))
UNION ALL SELECT 'retweets_unknown_user',
  (SELECT COUNT(*) FROM retweets r
   WHERE NOT EXISTS (SELECT 1 FROM tweet_users u WHERE u.user_id = r.user_id)
      OR (r.subscriber_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM tweet_users u WHERE u.user_id = r.subscriber_id)))
"""

# Exact distinct retweeters: the approximate job must equal these below 100.
DISTINCT_REACH_EXACT_SQL = """
SELECT message_id, COUNT(DISTINCT subscriber_id) AS approx_retweeters FROM retweets GROUP BY message_id
"""

TIME_TO_KTH_RETWEET_SQL = """
WITH r AS (
  SELECT message_id, retweeted_at,
         ROW_NUMBER() OVER (PARTITION BY message_id ORDER BY retweeted_at, user_id, subscriber_id NULLS FIRST,
                            received_at) AS n
  FROM retweets
)
SELECT message_id, MIN(retweeted_at) AS first_retweeted_at,
       (epoch_us(MAX(retweeted_at) FILTER (WHERE n = 10)) - epoch_us(MIN(retweeted_at))) / 1e6 AS seconds_to_10,
       (epoch_us(MAX(retweeted_at) FILTER (WHERE n = 100)) - epoch_us(MIN(retweeted_at))) / 1e6 AS seconds_to_100
FROM r GROUP BY message_id
"""

AUTHOR_WAVE_RATIO_SQL = WAVES_CTE + """
, f AS (SELECT user_id, SUM(number_retweets) AS first_wave_retweets FROM counts WHERE wave = 'FIRST' GROUP BY 1),
s AS (
  SELECT f1.user_id, COUNT(r.subscriber_id) AS second_wave_retweets
  FROM hop1 f1 JOIN retweets r ON r.user_id = f1.subscriber_id AND r.message_id = f1.message_id GROUP BY 1
)
SELECT f.user_id AS author_id, f.first_wave_retweets, COALESCE(s.second_wave_retweets, 0) AS second_wave_retweets,
       CASE WHEN f.first_wave_retweets = 0 THEN NULL
            ELSE CAST(COALESCE(s.second_wave_retweets, 0) AS DOUBLE) / f.first_wave_retweets END AS amplification
FROM f LEFT JOIN s ON f.user_id = s.user_id
"""

RETWEET_BURSTS_SQL = """
WITH h AS (
  SELECT message_id, date_trunc('hour', timezone('UTC', retweeted_at)) AS hour, COUNT(*) AS retweets
  FROM retweets GROUP BY 1, 2
), s AS (
  SELECT message_id, hour, retweets,
         COALESCE(SUM(retweets) OVER (PARTITION BY message_id ORDER BY epoch(hour)
                                      RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING), 0) / 24.0 AS trailing_avg
  FROM h
)
SELECT message_id, timezone('UTC', hour) AS hour, retweets, trailing_avg FROM s
WHERE retweets >= 10 AND retweets > 3.0 * trailing_avg
"""
