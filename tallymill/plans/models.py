"""Queries that train a model and return its predictions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.times import datetime_to_millis
from tallymill.models.activity import cluster_by_activity
from tallymill.models.direction import predict_direction
from tallymill.models.name_discovery import score_names
from tallymill.models.topics import assign_main_topics
from tallymill.models.trade_side import impute_sides
from tallymill.sources.catalog import read_articles, read_table

HOLDOUT_START = datetime(2025, 1, 6, tzinfo=UTC)


def trade_side_imputation(
    spark: SparkSession, tables: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the side of every trade that has no maker flag or falls in the holdout period."""
    return impute_sides(
        read_table(spark, tables, "trades"), datetime_to_millis(held_out_from)
    ).predictions


def next_candle_direction(
    spark: SparkSession, tables: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the predicted probability of a higher next close and the actual outcome for each holdout minute."""
    return predict_direction(
        read_table(spark, tables, "trades"), datetime_to_millis(held_out_from)
    ).predictions


def symbol_activity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster symbols into four groups by hourly trading activity."""
    return cluster_by_activity(read_table(spark, tables, "trades"))


def name_discovery(spark: SparkSession, tables: str) -> DataFrame:
    """Score frequent title-case words as personal names. High-scoring unlisted words are candidates for the lexicon."""
    return score_names(
        read_articles(spark, tables), read_table(spark, tables, "name_lexicon")
    )


def article_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Return each article's dominant topic, with the topic's weight and top terms."""
    return assign_main_topics(read_articles(spark, tables))
