"""Co-locate identical windows of a corpus in bounded-size shards without shuffling every window.

Consecutive windows that share a minimiser form one *piece* of text (a super-k-mer), and pieces are partitioned by
minimiser. Hashes only determine the shard; equality is checked on the text itself within each shard. Three
optimisations limit shuffle size and skew:

- A first pass counts only the minimisers. A window whose minimiser occurs once is unique and is not sent to a shard.
- Identical pieces are deduplicated before the shuffle, keeping their count and first position.
- Pieces of a skewed minimiser (one with too many distinct pieces, as at the edges of boilerplate) are split again
  using longer n-grams. The last pass hashes the whole window, so each minimiser represents one distinct window.

Shards report the windows to *keep* rather than those to remove: a duplicate window may appear in every document,
whereas a retained window belongs to exactly one. Each document then removes all of its other windows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    CHUNK_BYTES,
    apply_in_chunks,
    run_start_mask,
    text_chunks,
)
from tallymill.llm.repeats.minimisers import Minimisers
from tallymill.llm.repeats.units import Ranges, TextUnits
from tallymill.llm.rows import (
    ROW_KEY,
    ROW_COLUMN,
    text_or_empty,
    unwrap_fields,
    with_row_key,
)
from tallymill.scratch import materialize, releasing_shuffles, temporary_folder

SHARD_BYTES = 1 << 19

# A minimiser with more distinct pieces than this is treated as skewed and split.
MAX_PIECES = 500

# Hashing holds several 8-byte values per unit, so limit the chunk size to fit the CPU cache.
_HASHED_UNITS = 1 << 17

# While there is one row per range, each range is packed into a single long: ``start * 2^32 + stop``.
_RANGES_SCHEMA = "doc long, variant int, range long"

WindowSelector = Callable[[TextUnits, int, np.ndarray], np.ndarray]


def _build_range_batch(
    batch: pa.RecordBatch, units: TextUnits, ranges: Ranges
) -> pa.RecordBatch:
    """Build one row per range, packed and shifted to document positions by each text's ``start`` offset."""
    rows, (starts, stops) = units.locate(ranges)
    offsets = batch["start"].to_numpy()[rows]
    return (
        batch.select(ROW_KEY)
        .take(rows)
        .append_column("range", pa.array((starts + offsets) << 32 | stops + offsets))
    )


def _merge_ranges_per_document(ranges_df: DataFrame) -> DataFrame:
    """Collect each document's range ``starts`` and ``stops``, merging adjacent ranges by dropping shared endpoints."""
    grouped_df = (
        ranges_df.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("range").alias("ranges"))
    )
    return grouped_df.selectExpr(
        *ROW_KEY,
        "transform(ranges, one -> int(one >> 32)) AS starts",
        "transform(ranges, one -> int(one & 4294967295)) AS stops",
    ).selectExpr(
        *ROW_KEY,
        "array_except(starts, stops) AS starts",
        "array_except(stops, starts) AS stops",
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in text_chunks(batch["text"], size)
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces sorted by minimiser into shards of about ``size`` bytes, keeping each minimiser in one shard."""
    buffer = []
    for chunk in _iter_chunks(batches, size // 8):
        buffer.append(chunk)
        if sum(batch["text"].nbytes for batch in buffer) >= size:
            pieces = pa.concat_batches(buffer)
            last_group_start = np.flatnonzero(
                run_start_mask(pieces["minimiser"].to_numpy())
            )[-1]
            buffer = [pieces[last_group_start:]]
            if last_group_start:
                yield pieces[:last_group_start]
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class WindowRouter:
    """Shards windows of ``window`` units by minimiser and determines which ones to retain.

    ``judge(pieces, window, copies)`` receives a shard's distinct pieces, ordered by first occurrence in the corpus,
    and their occurrence counts. It returns the ascending positions of the windows to retain at that first occurrence.
    """

    units: type[TextUnits]
    window: int
    judge: WindowSelector
    most_pieces: int = MAX_PIECES
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if self.window < 2:
            raise ValueError("A window must be at least 2 long")

    @property
    def _grams(self) -> list[int]:
        """The n-gram sizes to try, from one that rarely repeats in typical text but gives long pieces, up to ``window``."""
        return sorted(
            {self.window // 3 + 1, self.window - self.window // 6, self.window}
        )

    @property
    def _excerpt_schema(self) -> str:
        return f"doc long, variant int, copies long, start int, text {self.units.SPARK_TYPE}"

    def _excerpts(
        self, batch: pa.RecordBatch, units: TextUnits, windows: Ranges
    ) -> pa.RecordBatch:
        """Build one row per run of ``windows``, containing the text that the run covers."""
        rows, local_ranges = units.locate(windows)
        spans = Ranges(windows.starts, windows.stops + self.window - 1)
        return (
            batch.select([*ROW_KEY, "copies"])
            .take(rows)
            .append_column(
                "start",
                pa.array(
                    batch["start"].to_numpy()[rows] + local_ranges.starts, pa.int32()
                ),
            )
            .append_column("text", units.texts(spans, spans.lengths))
        )

    def _small_parts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, TextUnits]]:
        """Yield small chunks of texts with their units, splitting long texts into overlapping excerpts."""
        for chunk in _iter_chunks(batches, _HASHED_UNITS):
            units = self.units(chunk["text"])
            if units.offsets[-1] <= 2 * _HASHED_UNITS + self.window:
                yield chunk, units
            else:
                windows = units.windows(self.window).cut(_HASHED_UNITS)
                yield from self._small_parts([self._excerpts(chunk, units, windows)])

    def _runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, units in self._small_parts(batches):
            minimisers = Minimisers(units, self.window, self._grams[0])
            runs, hashes = minimisers.runs()
            run_batch = _build_range_batch(chunk, units, runs).append_column(
                "minimiser", pa.array(hashes)
            )
            yield pa.concat_batches(
                [run_batch, run_batch.filter(np.isin(hashes, minimisers.recurring()))]
            )

    def _lone_windows(self, texts_df: DataFrame) -> DataFrame:
        runs_df = texts_df.mapInArrow(self._runs, f"{_RANGES_SCHEMA}, minimiser long")
        position_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "range")]
        return (
            runs_df.groupBy("minimiser")
            .agg(F.count("*").alias("runs"), *position_aggs)
            .filter("runs = 1")
        )

    def _between_lone_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, CHUNK_BYTES):
            units = self.units(chunk["text"])
            unique_windows = units.place(chunk["starts"], chunk["stops"])
            yield self._excerpts(
                chunk, units, units.windows(self.window, without=unique_windows)
            )

    def _cut(
        self, ngram_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk, units in self._small_parts(batches):
            runs, hashes = Minimisers(units, self.window, ngram_size).runs()
            yield self._excerpts(chunk, units, runs).append_column(
                "minimiser", pa.array(hashes)
            )

    def _pieces(self, texts_df: DataFrame, ngram_size: int) -> DataFrame:
        """Return the distinct pieces of ``texts_df``, each with its total ``copies`` and first position."""
        return (
            texts_df.mapInArrow(
                partial(self._cut, ngram_size),
                f"{self._excerpt_schema}, minimiser long",
            )
            .groupBy("minimiser", "text")
            .agg(
                F.sum("copies").alias("copies"),
                F.min(F.struct(*ROW_KEY, "start")).alias("first"),
            )
            .select("minimiser", "text", "copies", "first.*")
        )

    def _balanced_pieces(
        self, texts_df: DataFrame, temp_dir: str
    ) -> Iterator[DataFrame]:
        """Yield DataFrames of pieces that together cover every window once, with at most ``most_pieces`` per minimiser."""
        for ngram_size in self._grams:
            pieces_df = materialize(self._pieces(texts_df, ngram_size), temp_dir)
            skewed_df = materialize(
                pieces_df.groupBy("minimiser")
                .count()
                .filter(F.col("count") > self.most_pieces),
                temp_dir,
            )
            if ngram_size == self.window or skewed_df.isEmpty():
                yield pieces_df
                return
            yield pieces_df.join(skewed_df, "minimiser", "left_anti")
            texts_df = pieces_df.join(skewed_df, "minimiser", "left_semi")

    def _judge_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, self.shard_bytes):
            shard = shard.sort_by([(name, "ascending") for name in (*ROW_KEY, "start")])
            units = self.units(shard["text"])
            positions = self.judge(units, self.window, shard["copies"].to_numpy())
            yield _build_range_batch(
                shard, units, Ranges(positions, positions + 1).merged()
            )

    def _staying_windows(self, texts_df: DataFrame) -> DataFrame:
        spark = texts_df.sparkSession
        with temporary_folder(spark, "repeats") as temp_dir, releasing_shuffles(spark):
            unique_df = materialize(
                _merge_ranges_per_document(self._lone_windows(texts_df)), temp_dir
            )
            candidates_df = texts_df.join(unique_df, ROW_KEY, "left").mapInArrow(
                self._between_lone_windows, self._excerpt_schema
            )
            pieces_df = reduce(
                DataFrame.union,
                self._balanced_pieces(materialize(candidates_df, temp_dir), temp_dir),
            )
            shards_df = pieces_df.repartition("minimiser").sortWithinPartitions(
                "minimiser"
            )
            selected_df = _merge_ranges_per_document(
                shards_df.mapInArrow(self._judge_shards, _RANGES_SCHEMA)
            )
            endpoint_aggs = [
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("starts", "stops")
            ]
            return materialize(
                unique_df.union(selected_df).groupBy(*ROW_KEY).agg(*endpoint_aggs)
            )

    def apply(
        self,
        docs: DataFrame,
        build_result: Callable[[TextUnits, int, Ranges], pa.StructArray],
        fields: str,
    ) -> DataFrame:
        """Add the ``fields`` that ``build_result(units, window, retained_windows)`` computes for each document."""

        def process_chunk(
            texts: pa.Array, starts: pa.ListArray, stops: pa.ListArray
        ) -> pa.StructArray:
            units = self.units(texts)
            return build_result(
                units, self.window, Ranges(*map(np.sort, units.place(starts, stops)))
            )

        keyed_df = with_row_key(docs)
        text = text_or_empty(f"{ROW_COLUMN}.text").cast(self.units.SPARK_TYPE)
        excerpt_defaults = {"start": F.lit(0), "copies": F.lit(1).cast("long")}
        retained_df = self._staying_windows(
            keyed_df.select(*ROW_KEY, text.alias("text")).withColumns(excerpt_defaults)
        )
        result = apply_in_chunks(
            process_chunk, f"struct<{fields}>", text, F.col("starts"), F.col("stops")
        )
        return unwrap_fields(keyed_df.join(retained_df, ROW_KEY, "left"), result)
