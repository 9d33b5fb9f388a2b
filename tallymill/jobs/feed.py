"""Upsert a feed of new, late, redelivered and corrected trades into a trade store and refresh its derived bars."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.trades import SYMBOL_DATE_KEY, TRADE_FIELDS, TRADE_KEY
from tallymill.jobs.bar_tables import BarTable
from tallymill.operators.market.cleaning import deduplicate_trades
from tallymill.operators.ordering import reduce_by_range
from tallymill.operators.versions import classify_change, get_latest_records
from tallymill.scratch import materialize, temporary_folder
from tallymill.sources.tables import PartitionOverwrite, StoredTable
from tallymill.sources.trade_store import (
    BY_DAY,
    BY_DAY_AND_BUCKET,
    with_layout_columns,
    trade_store,
)

_KEY = list(TRADE_KEY)
_DELIVERY_COLUMNS = ("symbol", *TRADE_FIELDS, "delivery_id")
_VALUE_COLUMNS = tuple(name for name in TRADE_FIELDS if name not in TRADE_KEY)
_ID_RANGE_SCHEMA = "symbol string, trade_date date, bucket int, hour int, first_id bigint, last_id bigint, listing bigint"


def initialize_store(trades: DataFrame, path: str) -> StoredTable:
    """Deduplicate ``trades`` and write them to a store partitioned by day and symbol hash, ready for ``merge_feed``."""
    store = trade_store(trades.sparkSession, path, BY_DAY_AND_BUCKET)
    store.journal().recover()
    # A single shuffle both co-locates duplicates and limits each task to a few output partitions.
    sort_columns = ["bucket", *_KEY]
    deduplicated = reduce_by_range(
        with_layout_columns(trades, ("bucket",)),
        sort_columns,
        lambda df: df.dropDuplicates(sort_columns),
    )
    store.replace(with_layout_columns(deduplicated, BY_DAY), distributed=True)
    return store


def _id_spans(store: StoredTable) -> DataFrame:
    """Return the trade id range per symbol and partition, refreshing the stored index where files have changed."""
    range_index = StoredTable(
        store.spark, f"{store.path}/_id_spans/days", _ID_RANGE_SCHEMA, BY_DAY
    )
    range_index.journal().recover()
    partition_columns = list(store.partition_by)
    with temporary_folder(store.spark, "spans") as temp_dir:
        changed_partitions = materialize(
            store.listings().join(
                range_index.read(), [*partition_columns, "listing"], "left_anti"
            ),
            temp_dir,
        )
        by_symbol = store.read_partitions(changed_partitions).groupBy(
            sorted({*partition_columns, "symbol"})
        )
        new_ranges = by_symbol.agg(
            F.min("trade_id").alias("first_id"), F.max("trade_id").alias("last_id")
        )
        unchanged_ranges = range_index.read_partitions(changed_partitions).join(
            changed_partitions, partition_columns, "left_anti"
        )
        refreshed_ranges = unchanged_ranges.unionByName(
            changed_partitions.join(new_ranges, partition_columns, "left"),
            allowMissingColumns=True,
        )
        range_index.journal().apply(PartitionOverwrite(range_index, refreshed_ranges))
    return range_index.read()


def _read_candidate_partitions(deliveries: DataFrame, store: StoredTable) -> DataFrame:
    """Read the partitions that may contain the delivered ids. Ids increase, so few match regardless of timestamps."""
    by_day = with_layout_columns(deliveries, BY_DAY).groupBy(*SYMBOL_DATE_KEY)
    delivered_ranges = by_day.agg(
        F.min("trade_id").alias("lowest"), F.max("trade_id").alias("highest")
    ).drop("trade_date")
    partitions = (
        _id_spans(store)
        .join(delivered_ranges, "symbol")
        .filter("first_id <= highest AND lowest <= last_id")
    )
    return store.read_partitions(partitions)


def _get_deliveries_to_upsert(feed: DataFrame, store: StoredTable) -> DataFrame:
    """Return each trade's latest delivery if newer than any stored one, with ``change`` and ``former_timestamp``."""
    with temporary_folder(store.spark, "feed") as temp_dir:
        latest = materialize(
            get_latest_records(feed.select(*_DELIVERY_COLUMNS), _KEY, "delivery_id"),
            temp_dir,
        )
        existing = deduplicate_trades(
            _read_candidate_partitions(latest, store).join(latest, _KEY, "left_semi")
        ).select(
            *_KEY,
            F.struct(*_VALUE_COLUMNS).alias("former"),
            F.col("delivery_id").alias("former_delivery_id"),
        )
        upserts = latest.join(existing, _KEY, "left").filter(
            "(former_delivery_id >= delivery_id) IS NOT TRUE"
        )
        change = classify_change(F.col("former"), F.struct(*_VALUE_COLUMNS)).alias(
            "change"
        )
        return materialize(
            upserts.select(
                *_DELIVERY_COLUMNS,
                change,
                F.col("former.timestamp").alias("former_timestamp"),
            )
        )


def merge_feed(
    feed: DataFrame, store: StoredTable, bars: BarTable | None = None
) -> DataFrame:
    """Upsert each trade's latest delivery into ``store``, and keep ``bars`` in sync.

    The store records each row's delivery id, so feeds can be merged in any order, split into batches or replayed.
    Only partitions that a trade is written to or removed from are rewritten. An interrupted merge is safe to rerun:
    the bars are refreshed first, while the store still has each trade's previous timestamp.

    Returns the applied deliveries, with ``change`` set to ``inserted``, ``updated`` or ``unchanged``.
    """
    store.journal().recover()
    upserts = _get_deliveries_to_upsert(feed, store)
    affected_timestamps = upserts.selectExpr(
        "symbol",
        "timestamp AS new_time",
        "explode(array_compact(array(timestamp, former_timestamp))) AS timestamp",
    )
    has_incoming_rows = F.expr("bool_or(timestamp <=> new_time) AS entered")
    affected_partitions = materialize(
        with_layout_columns(affected_timestamps, store.partition_by)
        .groupBy(*store.partition_by)
        .agg(has_incoming_rows)
    )
    # Most deliveries are inserts. Excluding their keys usually lets the join avoid shuffling the stored rows.
    replaced_keys = materialize(upserts.filter("change != 'inserted'").select(*_KEY))
    merged = (
        store.read_partitions(affected_partitions)
        .join(replaced_keys, _KEY, "left_anti")
        .unionByName(
            with_layout_columns(upserts.select(*_DELIVERY_COLUMNS), store.partition_by),
            allowMissingColumns=True,
        )
    )
    refresh_bars = None if bars is None else partial(bars.refresh, affected_timestamps)
    store.rewrite(
        merged,
        may_empty=affected_partitions.filter("NOT entered"),
        beforehand=refresh_bars,
    )
    return upserts.drop("former_timestamp")
