"""Schema, keys and column expressions for trades."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import as_column

# Trade fields and their data types, in the column order of the daily CSV files.
TRADE_FIELDS = {
    "trade_id": "bigint",
    "price": "double",
    "quantity": "double",
    "quote_qty": "double",
    "timestamp": "bigint",
    "is_buyer_maker": "boolean",
    "is_best_match": "boolean",
}
TRADE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TRADE_FIELDS.items()
)

TRADE_KEY = ("symbol", "trade_id")
TRADE_ORDER = ("timestamp", "trade_id")
SYMBOL_DATE_KEY = ("symbol", "trade_date")

_INFINITY = float("inf")


def is_finite(column: Column | str) -> Column:
    """Check whether a value is finite. Returns false for NaN, which Spark sorts above infinity, and null for null."""
    column = as_column(column)
    return (column > -_INFINITY) & (column < _INFINITY)


def is_positive(column: Column | str) -> Column:
    """Check whether a value is finite and positive. Uses plain comparisons to allow Parquet predicate pushdown."""
    column = as_column(column)
    return (column > 0) & (column < _INFINITY)


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = as_column(column)
    return F.when(is_finite(column), column)


def trade_side(is_buyer_maker: Column | str = "is_buyer_maker") -> Column:
    """Return the aggressor side: ``sell`` if the buyer was the maker, ``buy`` if the flag is false or null."""
    return F.when(as_column(is_buyer_maker), "sell").otherwise("buy")


def extract_symbol_from_file_name(file_name: Column | str) -> Column:
    """The upper-cased symbol of a file named like ``btcusdt-trades-2025-01-01.csv``, in whatever folder."""
    return F.upper(F.substring_index(F.substring_index(file_name, "/", -1), "-", 1))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.zeroifnull(F.sum(column))


def id_group() -> Column:
    """Return a grouping key shared by 64 consecutive trade ids, for use with ``count_distinct_ids_in_group``."""
    return F.shiftright("trade_id", 6).alias("id_group")


def count_distinct_ids_in_group() -> Column:
    """Return the exact distinct count of trade ids in one ``id_group``, aggregated as a 64-bit bitmap.

    Summing these counts gives the number of distinct trades while shuffling one row for up to 64 ids.
    """
    return F.expr("bit_count(bit_or(shiftleft(1L, int(trade_id & 63))))")
