"""Deduplication and change detection for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_col: Column | str
) -> DataFrame:
    """Return the record with the highest ``version_col`` for each key. Versions must be unique within a key.

    Uses an aggregation, so keys with many versions are partially aggregated before the shuffle.
    """
    return df.groupBy(*key_cols).agg(
        *(
            F.max_by(name, version_col).alias(name)
            for name in df.columns
            if name not in key_cols
        )
    )


def classify_change(previous: Column, current: Column) -> Column:
    """Return ``inserted`` if the ``previous`` struct is null, otherwise ``unchanged`` or ``updated``.

    Null and NaN fields compare equal to themselves.
    """
    return (
        F.when(previous.isNull(), "inserted")
        .when(previous == current, "unchanged")
        .otherwise("updated")
    )
