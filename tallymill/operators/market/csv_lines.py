"""Parse the headerless seven-column CSV format in which trades are published.

Fields are split on every comma, without quoting or trimming, and empty fields become null. Spark's CSV reader and
casts are more lenient (they accept `` 1``, ``NaN``, ``1.5d`` or ``yes``), so lines are validated with a regex first.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import prevent_filter_pushdown
from tallymill.functions.trades import TRADE_FIELDS, is_finite

# Regex patterns for each data type. The fast-path patterns match common short forms that cannot overflow.
_BOOLEAN_PATTERN = "(?i:true|false)"
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "boolean": _BOOLEAN_PATTERN,
}
_FAST_PATH_TYPE_PATTERNS = {
    "bigint": r"\d{1,18}+",
    "double": r"\d{1,99}+\.?+\d{0,99}+",
    "boolean": "(?:True|False)",
}

_LINE_PATTERN = (
    r"\A"
    + ",".join(f"(?:{_TYPE_PATTERNS[dtype]})?" for dtype in TRADE_FIELDS.values())
    + r"\z"
)
_FAST_PATH_LINE_PATTERN = (
    r"\A"
    + ",".join(_FAST_PATH_TYPE_PATTERNS[dtype] for dtype in TRADE_FIELDS.values())
    + r"\z"
)


def _fields() -> Column:
    return F.split("line", ",", len(TRADE_FIELDS) + 1)


def _is_in_range(text: Column, dtype: str) -> Column:
    """Check that a well-formed numeric field is empty or fits in ``dtype``."""
    value = text.try_cast(dtype)
    return (text == "") | (is_finite(value) if dtype == "double" else value.isNotNull())


def line_status() -> Column:
    """Classify ``line`` as ``ok`` (a valid trade), ``blank``, ``field_count`` (not seven fields) or ``bad_value``."""
    line, fields = F.col("line"), _fields()
    range_checks = (
        _is_in_range(fields[index], dtype)
        for index, dtype in enumerate(TRADE_FIELDS.values())
        if dtype != "boolean"
    )
    return (
        F.when(line.rlike(_FAST_PATH_LINE_PATTERN), "ok")
        .when(line.isNull() | (line == ""), "blank")
        .when(F.size(fields) != len(TRADE_FIELDS), "field_count")
        .when(reduce(and_, range_checks, line.rlike(_LINE_PATTERN)), "ok")
        .otherwise("bad_value")
    )


def with_trade_fields(valid_lines: DataFrame) -> DataFrame:
    """Add the seven typed fields to already validated lines; a null ``line`` produces null fields."""
    indexed_fields = enumerate(TRADE_FIELDS.items())
    cast_exprs = (
        f"try_cast(get(_fields, {index}) AS {dtype}) AS {name}"
        for index, (name, dtype) in indexed_fields
    )
    return valid_lines.withColumn(
        "_fields", prevent_filter_pushdown(_fields())
    ).selectExpr(*valid_lines.columns, *cast_exprs)


def parse_trade_lines(lines: DataFrame) -> DataFrame:
    """Add the ``line_status`` as ``status``, and the seven typed fields, which are all null unless it is ``ok``."""
    validated = lines.withColumn(
        "status", prevent_filter_pushdown(line_status())
    ).withColumnRenamed("line", "_raw_line")
    parsed = with_trade_fields(
        validated.withColumn("line", F.expr("IF(status = 'ok', _raw_line, NULL)"))
    )
    return parsed.drop("line").withColumnRenamed("_raw_line", "line")
