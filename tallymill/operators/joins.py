"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate on its grouping key, splitting hot keys across tasks.

    Adaptive query execution broadcasts a small aggregate. Otherwise, it splits a skewed partition only if both sides
    come directly from a shuffle, but an aggregate is already partitioned by its key. Rebalancing it first forces
    the join to reshuffle it.
    """
    return rows.join(summary.hint("rebalance"), on, how)
