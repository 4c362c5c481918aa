"""Publishing and round-trip jobs: Avro datasets, CSV reading files, column naming.

Each job writes to a fresh folder under the work folder; an existing target
is always refused rather than overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.operators.cascade import roots
from stockwave.operators.retweet_stats import published_dataset_checks
from stockwave.session import new_run_path, save_table
from stockwave.sources import avro, csv
from stockwave.sources.tables import read_table

CASCADE_TABLES = ["tweet_users", "tweet_texts", "tweet_authors", "retweets"]


def avro_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Avro directory and read it back with the stored schema."""
    avro.write_avro(df, path)
    return avro.read_avro(df.sparkSession, path)


def avro_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All retweet edges written as Avro and read back unchanged."""
    retweets = read_table(spark, data_dir, "retweets", declared=False)
    return avro_roundtrip(retweets, new_run_path(spark, "avro_roundtrip"))


def users_avro_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user directory written as Avro and read back."""
    users = read_table(spark, data_dir, "tweet_users", declared=False)
    return avro_roundtrip(users, new_run_path(spark, "users_avro"))


def publish_retweet_datasets(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish the cascade tables as Avro and count the rows read back per dataset."""
    spark = next(iter(tables.values())).sparkSession
    paths = avro.publish_datasets(tables, root)
    counts = [avro.read_avro(spark, path).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("dataset"), "n_rows") for name, path in paths.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_retweet_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four cascade tables published as separate Avro datasets, rows counted on read-back."""
    tables = {name: read_table(spark, data_dir, name, declared=False) for name in CASCADE_TABLES}
    return publish_retweet_datasets(tables, new_run_path(spark, "published"))


class PublishBlocked(RuntimeError):
    """A blocking validation check found violations; nothing was published."""


def publish_if_valid(tables: dict[str, DataFrame], root: str, blocking: list[str]) -> DataFrame:
    """Validate the four cascade tables, then publish them unless a blocking check fails.

    The report (eight rows) is written as a table next to the datasets and
    returned; the check names in ``blocking`` stop the publication when
    their violation count is above zero.
    """
    report = save_table(published_dataset_checks(
        tables["tweet_users"], tables["tweet_texts"], tables["tweet_authors"], tables["retweets"]),
        "published_dataset_checks")
    failed = [r["check_name"] for r in report.filter(F.col("check_name").isin(blocking))
              .filter(F.col("violations") > 0).collect()]
    if failed:
        raise PublishBlocked(f"blocking checks violated: {failed}")
    avro.publish_datasets(tables, root)
    return report


def csv_roundtrip(readings: DataFrame, path: str) -> DataFrame:
    """Readings written as CSV with a header and read back with inferred types."""
    csv.write_readings_csv(readings, path)
    back = csv.read_csv_inferred(readings.sparkSession, path)
    return back.select(F.col("position_id").cast("bigint").alias("position_id"),
                       F.col("amount").cast("double").alias("amount"),
                       F.col("event_time").cast("bigint").alias("event_time"))


def csv_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings written as CSV with a header and read back with inferred column types."""
    return csv_roundtrip(read_table(spark, data_dir, "stock_readings"), new_run_path(spark, "readings_csv"))


def position_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and warehouse of every registration, duplicates kept (a plain projection)."""
    return read_table(spark, data_dir, "stock_positions").select("product", "warehouse")


def cascade_roots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorship rows with the author renamed to the cascade's root user."""
    return roots(read_table(spark, data_dir, "tweet_authors"))


def named_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user directory with its columns named by position."""
    raw = read_table(spark, data_dir, "tweet_users", declared=False)
    return raw.toDF("user_id", "first_name", "last_name", "is_spam")


CSV_ROUNDTRIP_SQL = """
SELECT position_id, CAST(amount AS DOUBLE) AS amount, CAST(epoch(event_time) AS BIGINT) AS event_time
FROM stock_readings
"""

AVRO_ROUNDTRIP_SQL = "SELECT * FROM retweets"
USERS_AVRO_ROUNDTRIP_SQL = "SELECT * FROM tweet_users"

PUBLISH_RETWEET_DATASETS_SQL = """
SELECT 'tweet_users' AS dataset, COUNT(*) AS n_rows FROM tweet_users
UNION ALL SELECT 'tweet_texts', COUNT(*) FROM tweet_texts
UNION ALL SELECT 'tweet_authors', COUNT(*) FROM tweet_authors
UNION ALL SELECT 'retweets', COUNT(*) FROM retweets
"""

POSITION_PRODUCTS_SQL = "SELECT product, warehouse FROM stock_positions"
CASCADE_ROOTS_SQL = "SELECT author_id AS user_id, message_id FROM tweet_authors"
NAMED_USERS_SQL = "SELECT user_id, first_name, last_name, is_spam FROM tweet_users"
