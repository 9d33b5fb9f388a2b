"""General helpers for building column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression to block predicate pushdown. Select the result as a top-level column.

    The optimizer would otherwise inline ``expr`` into every filter on it; exploding a one-element array prevents that.
    """
    return F.explode(F.array(expr))


def struct_array_literal(rows: Iterable[Row], schema: StructType) -> Column:
    """Build a literal array of structs, sent to the JVM as a single JSON string regardless of row count."""
    return F.from_json(
        F.lit(json.dumps([row.asDict() for row in rows], default=str)),
        ArrayType(schema),
    )
