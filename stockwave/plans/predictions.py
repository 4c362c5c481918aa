"""Learned jobs: cascade size, spam accounts and next-day stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwave.operators import models
from stockwave.sources.tables import read_table


def cascade_size_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cascade_size_prediction(read_table(spark, data_dir, "retweets"))


def spam_account_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.spam_account_scores(read_table(spark, data_dir, "tweet_users"),
                                      read_table(spark, data_dir, "tweet_authors"),
                                      read_table(spark, data_dir, "retweets"))


def stock_level_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stock_level_forecast(read_table(spark, data_dir, "stock_readings"))
