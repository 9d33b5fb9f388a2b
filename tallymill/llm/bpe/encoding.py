"""Encode a corpus to token ids and decode them.

Spark counts word frequencies across the corpus. The most frequent words are encoded once and compiled into a
transducer file that each executor fetches and memory-maps. Tasks look words up in it and run BPE merges only on misses.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    concatenate_lists,
    apply_in_chunks,
    list_lengths,
    factorize,
    lengths_to_offsets,
)
from tallymill.llm.bpe.transducer import Transducer
from tallymill.llm.bpe.vocabulary import Vocabulary
from tallymill.llm.rows import unwrap_rows, unwrap_fields, sanitize_utf8, wrap_rows
from tallymill.llm.selections import get_frequent_words
from tallymill.llm.words import split_words
from tallymill.scratch import ship_file
from tallymill.sources.files import SharedPath

MAX_LEXICON_WORDS = 200_000

# A word missing from the lexicon is encoded once per chunk, so larger chunks repeat fewer merges.
_CHUNK_BYTES = 4 << 20


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load the tokenizer file at ``path`` from any storage Spark can read. Executors do not need access to it."""
    return Vocabulary(SharedPath(spark, path).read_file().decode())


def compile_lexicon(
    texts: DataFrame, vocabulary: Vocabulary, num_words: int
) -> Transducer:
    """Build a transducer for up to ``num_words`` of the most frequent words in the ``text`` column."""
    words = get_frequent_words(texts.withColumn("label", F.lit(0)), num_words)[
        "word"
    ].combine_chunks()
    return Transducer.compile(
        zip(words.to_pylist(), vocabulary.encode_words(words).to_pylist())
    )


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Transducer
) -> pa.ListArray:
    """Return the token ids for each text."""
    words = split_words(texts)
    codes, unique_words = factorize(words.flatten())
    in_lexicon, lexicon_ids = lexicon.look_up(unique_words)
    ids = pa.concat_arrays(
        [lexicon_ids, vocabulary.encode_words(unique_words.filter(~in_lexicon))]
    )
    indices = (
        np.where(
            in_lexicon, np.cumsum(in_lexicon), len(lexicon_ids) + np.cumsum(~in_lexicon)
        )
        - 1
    )
    return concatenate_lists(ids.take(indices[codes]), list_lengths(words))


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    offsets = 4 * lengths_to_offsets(list_lengths(ids))
    data = ids.flatten().to_numpy().astype("<u4")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())


def _encode_chunk(
    vocabulary: Vocabulary, lexicon_file: str, round_trip: bool, texts: pa.Array
) -> pa.StructArray:
    ids = encode_texts(
        texts, vocabulary, Transducer.memory_map(SparkFiles.get(lexicon_file))
    )
    fields = {"ids": ids, "packed_ids": _pack_token_ids(ids)} | (
        {"decoded": vocabulary.decode(ids)} if round_trip else {}
    )
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_lexicon_words: int = MAX_LEXICON_WORDS,
    round_trip: bool = False,
) -> DataFrame:
    """Add each text's token ``ids``, and ``packed_ids`` with the same ids as little-endian 32-bit integers.

    The ids match the ``tokenizers`` library with no added special tokens, truncation or padding; a special token
    that appears in a text is encoded as its id. ``max_lexicon_words`` caps the transducer size and only affects speed.
    With ``round_trip``, the ``decoded`` column from ``decode`` is added in the same pass.

    Null text is treated as empty and has no ids. Rows are encoded independently, so document ids and duplicate rows
    have no effect. Texts and words are never truncated, and empty input produces no rows.
    """
    rows = wrap_rows(docs, text=sanitize_utf8())
    lexicon_file = ship_file(
        docs.sparkSession,
        "lexicon",
        compile_lexicon(rows, vocabulary, max_lexicon_words).to_bytes(),
    )
    encode_chunk = partial(_encode_chunk, vocabulary, lexicon_file, round_trip)
    fields = "ids: array<int>, packed_ids: binary" + (
        ", decoded: string" if round_trip else ""
    )
    return unwrap_fields(
        rows,
        apply_in_chunks(
            encode_chunk, f"struct<{fields}>", F.col("text"), limit=_CHUNK_BYTES
        ),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the tokens of ``ids`` joined by spaces, matching a tokenizer with no decoder.

    Special tokens are kept. Null and unknown ids are skipped, and a null list is treated as empty.
    """
    rows = wrap_rows(encoded, ids=F.col("ids").cast("array<bigint>"))
    return unwrap_rows(
        rows, decoded=apply_in_chunks(vocabulary.decode, "string", F.col("ids"))
    )
