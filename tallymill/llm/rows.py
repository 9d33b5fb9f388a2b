"""Helpers for passing input rows through an operator without column name collisions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMN = "row"

# The key columns that identify a document; see ``with_row_key``.
ROW_KEY = ["doc", "variant"]

_MAX_ID = 2**63 - 1


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into the ``ROW_COLUMN`` struct and add working ``columns`` computed from the row."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in columns.items())
    )


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the original columns and append ``results``, which replace any columns of the same name."""
    column_names = [
        name
        for name in wrapped_df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in results
    ]
    return wrapped_df.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in column_names),
        *(column.alias(name) for name, column in results.items())
    )


def unwrap_fields(wrapped_df: DataFrame, result: Column) -> DataFrame:
    """Apply ``unwrap_rows`` with the fields of the ``result`` struct, which is evaluated once per row."""
    result_df = wrapped_df.select(ROW_COLUMN, result.alias("result"))
    return unwrap_rows(
        result_df,
        **{
            name: F.col("result")[name]
            for name in result_df.schema["result"].dataType.names
        }
    )


def protect_columns(docs: DataFrame) -> DataFrame:
    """Wrap ``docs`` so that an operator's intermediate results cannot overwrite the original columns."""
    return wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))


def restore_columns(wrapped_df: DataFrame, **updates: Column) -> DataFrame:
    """Restore the columns passed to ``protect_columns`` in their original order, applying ``updates``."""
    updated_row = reduce(
        lambda row, update: row.withField(*update), updates.items(), F.col(ROW_COLUMN)
    )
    return unwrap_rows(wrapped_df.select(updated_row.alias(ROW_COLUMN)))


def text_or_empty(column_name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def sanitize_utf8(column_name: str = "text") -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8 bytes, for character-level processing."""
    return F.make_valid_utf8(text_or_empty(column_name))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Apply ``wrap_rows`` and add the non-null ``ROW_KEY`` columns used to join results back to the input.

    ``doc`` is the ``doc_id``, with nulls sorting last. ``variant`` is a hash of the text that distinguishes different
    texts with the same id, so only duplicate documents share a key.
    """
    return wrap_rows(
        docs,
        doc=F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        variant=F.hash(text_or_empty()),
    )
