"""Order-dependent computations that scale to large or skewed groups.

A window partitioned by a key sends all of that key's rows to one task. Here each row has a ``BLOCK`` number
that is non-decreasing in sort order. Windows run within each block, and only a few rows per block are
shuffled to merge results across blocks. The results match those of a plain window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.columns import struct_array_literal
from tallymill.operators import tasks
from tallymill.scratch import materialize

BLOCK = "_block"
BLOCK_ROWS = 1_000_000

# ``monotonically_increasing_id`` stores the per-partition row number in the low bits and the partition ID above them.
_ROW_BITS = 33
_SAMPLES_PER_BLOCK = 20
_SHORT_BLOCKS_PER_TASK = 16


def _cut(in_ranges: DataFrame, order: Sequence[str], block_rows: int) -> DataFrame:
    """Sort each range partition and split it into blocks. Materialized because Spark resamples bounds on every sort."""
    block = F.call_function("div", F.monotonically_increasing_id(), F.lit(block_rows))
    return materialize(in_ranges.sortWithinPartitions(*order).withColumn(BLOCK, block))


def with_blocks(rows: DataFrame, order: Sequence[str], weight: int = 1) -> DataFrame:
    """Add a ``BLOCK`` column that splits the rows, sorted by ``order``, into blocks of at most ``BLOCK_ROWS``.

    The limit holds regardless of input size or key skew. ``weight`` is the cost of each row relative to a
    typical row.
    """
    return _cut(
        tasks.repartition_by_range(rows, order, rows.count() * weight),
        order,
        max(BLOCK_ROWS // weight, 1),
    )


def reduce_by_range(
    rows: DataFrame,
    order: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame],
    reduce_range: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``reduce`` and range-partition by ``order``. ``reduce`` must only merge rows with equal ``order`` values.

    The range shuffle co-locates duplicates, so rows are pre-aggregated only if a sample shows a key exceeding a block.
    ``reduce_range`` is an optional, cheaper equivalent of ``reduce`` for rows that are already co-located.
    """
    fraction = min(_SAMPLES_PER_BLOCK / BLOCK_ROWS, 1.0)
    sample_counts = rows.select(*order).sample(fraction, seed=0).groupBy(*order).count()
    max_key_count, sample_size = sample_counts.selectExpr(
        "zeroifnull(max(count))", "zeroifnull(sum(count))"
    ).first()
    num_rows = round(sample_size / fraction)
    if max_key_count <= _SAMPLES_PER_BLOCK:
        return (reduce_range or reduce)(
            tasks.repartition_by_range(rows, order, num_rows)
        )
    return tasks.repartition_by_range(reduce(rows), order, num_rows)


def _deduplicate_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate rows, reusing each range's sort where possible. Grouping would buffer its rows two more times."""
    window = Window.partitionBy(
        *order, *(name for name in rows.columns if name not in order)
    ).orderBy(*order)
    copies = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def deduplicate_by_grouping(df: DataFrame) -> DataFrame:
        return df.groupBy(*rows.columns).agg(F.count("*").alias("copies"))

    def deduplicate_by_sorting(df: DataFrame) -> DataFrame:
        numbered = df.withColumns(
            {"copies": copies, "_copy": F.row_number().over(window)}
        )
        return numbered.filter("_copy = 1").drop("_copy")

    return reduce_by_range(rows, order, deduplicate_by_grouping, deduplicate_by_sorting)


def deduplicate_with_blocks(
    rows: DataFrame, order: Sequence[str], short_blocks: bool = False
) -> DataFrame:
    """Deduplicate rows, count their occurrences in ``copies``, and assign blocks as ``with_blocks`` does.

    Blocks are hash-partitioned, so the largest task grows with the number of blocks. ``short_blocks`` evens out
    this skew with many small blocks per task. Use it when merging across blocks is cheap, as for running sums.
    """
    max_rows = (
        max(tasks.TASK_ROWS // _SHORT_BLOCKS_PER_TASK, 1)
        if short_blocks
        else BLOCK_ROWS
    )
    return _cut(_deduplicate_by_range(rows, order), order, min(max_rows, BLOCK_ROWS))


def repartition_by_block(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` and ``BLOCK`` as needed so that each task processes only a few blocks."""
    return tasks.repartition_by_keys(rows, [*keys, BLOCK], rows.count())


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = {name: f"_carried_{name}" for name in values}
    rows = rows.withColumns(dict(values))
    block_prefixes = rows.groupBy(*keys, BLOCK).agg(
        *(
            aggregate(aggregate(name)).over(preceding_blocks).alias(prefix_cols[name])
            for name in values
        )
    )
    return (
        repartition_by_block(rows, keys)
        .withColumns({name: aggregate(name).over(running_window) for name in values})
        .join(block_prefixes, [*keys, BLOCK])
        .withColumns(
            {name: combine(F.col(prefix_cols[name]), F.col(name)) for name in values}
        )
        .drop(*prefix_cols.values())
    )


def running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add a per-key running sum of each non-null expression in ``values``, named after its keyword."""
    return _with_running_aggregate(
        rows,
        keys,
        order,
        values,
        F.sum,
        lambda prefix, local: F.zeroifnull(prefix) + local,
    )


def with_running_max(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add a per-key running maximum of each expression in ``values``, named after its keyword. Nulls are ignored.

    For a struct that starts with the ``order`` columns, this forward-fills the latest non-null value.
    """
    return _with_running_aggregate(rows, keys, order, values, F.max, F.greatest)


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_offset: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    where: Column | None = None,
) -> DataFrame:
    """Add ``build_columns(window)``, which may lag or lead by up to ``max_offset`` rows, and filter by ``where``.

    Interior rows have all their neighbours in the same block. Rows near a boundary are recomputed in a
    window over the boundary rows of all the key's blocks. ``order`` must be unique within a key. The per-block
    pass is materialized eagerly, so the result is cheap to read several times.
    """
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    predicate = F.lit(True) if where is None else where

    def is_near_boundary(distance: int) -> Column:
        return (F.row_number().over(block_window) <= distance) | F.lead(
            BLOCK, distance
        ).over(block_window).isNull()

    new_cols = {
        "_at_end": is_near_boundary(max_offset),
        "_seen_from_end": is_near_boundary(2 * max_offset),
        **build_columns(block_window),
    }
    per_block = repartition_by_block(rows, keys).withColumns(new_cols)
    materialized = materialize(per_block.filter(F.col("_seen_from_end") | predicate))
    boundary_rows = (
        materialized.filter("_seen_from_end")
        .withColumns(build_columns(key_window))
        .filter("_at_end")
    )
    return (
        materialized.filter("NOT _at_end")
        .unionByName(boundary_rows)
        .filter(predicate)
        .drop("_at_end", "_seen_from_end")
    )


def _compute_partition_offsets(numbered: DataFrame, count: str) -> Column:
    """Return an array literal, indexed by partition ID, of the ``rows`` and ``total`` of all preceding partitions."""
    sizes = numbered.groupBy("_task").agg(
        F.count("*").alias("rows"), F.sum(count).alias("total")
    )
    sizes_by_partition = {
        partition_id: (num_rows, total)
        for partition_id, num_rows, total in sizes.collect()
    }
    offsets = [Row(rows=0, total=0)]
    for partition_id in range(max(sizes_by_partition, default=0)):
        num_rows, total = sizes_by_partition.get(partition_id, (0, 0))
        offsets.append(
            Row(rows=offsets[-1].rows + num_rows, total=offsets[-1].total + total)
        )
    return struct_array_literal(offsets, sizes.drop("_task").schema)


def rank_by_count(
    counts: DataFrame, count: str, item: str, running_count: str | None = None
) -> DataFrame:
    """Add a 1-based ``position`` by descending ``count``, then ascending ``item``, and an optional running count.

    After a single sort, each partition numbers its own rows and adds the offset of the preceding partitions.
    """
    order = [F.desc(count), F.col(item)]
    sorted_counts = counts.repartitionByRange(*order).sortWithinPartitions(*order)
    row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    numbered = materialize(
        sorted_counts.withColumns(
            {"_task": F.spark_partition_id(), "_place": row_index}
        )
    )
    offset = F.get(_compute_partition_offsets(numbered, count), "_task")
    new_cols = {"position": offset["rows"] + F.col("_place") + 1}
    if running_count:
        new_cols[running_count] = offset["total"] + F.sum(count).over(
            Window.partitionBy("_task").orderBy("_place")
        )
    return numbered.withColumns(new_cols).drop("_task", "_place")


def top_k(counts: DataFrame, count: str, item: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest ``count``, breaking ties by ascending ``item``. Avoids a full sort."""
    return counts.orderBy(F.desc(count), item).limit(k)
