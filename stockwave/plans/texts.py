"""Jobs over message texts and user names: duplicate and near-duplicate texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwave.operators import similarity
from stockwave.sources.tables import read_table


def message_text_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.message_text_duplicates(read_table(spark, data_dir, "tweet_texts"))


def near_duplicate_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.near_duplicate_texts(read_table(spark, data_dir, "tweet_texts"))
