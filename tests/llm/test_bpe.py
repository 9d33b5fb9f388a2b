"""Tests for the BPE transducer, merges and encoder, using the ``tokenizers`` library as the reference."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.bpe.encoding import decode, encode, encode_texts
from tallymill.llm.bpe.transducer import Transducer
from tallymill.llm.bpe.vocabulary import Vocabulary
from tallymill.llm.tables import read_table
from tests.comparing import assert_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "ΟΣ",
    "e\u0301",
    "\x85",
    "\x1c",
    " ",
    "aa",
]


@pytest.fixture(scope="module")
def description() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


@pytest.fixture(scope="module")
def library(description) -> Tokenizer:
    return Tokenizer.from_str(description)


@pytest.fixture(scope="module")
def vocabulary(description) -> Vocabulary:
    return Vocabulary(description)


def tokenize_with_reference(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        ids,
        np.array(ids, "<u4").tobytes(),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


@given(
    st.dictionaries(
        st.text("abé\x00", min_size=1, max_size=5),
        st.lists(st.integers(0, 2), max_size=4),
    )
)
def test_transducer_accepts_only_compiled_words(entries):
    words = [
        *entries,
        *(word[:-1] for word in entries),
        *(word + "a" for word in entries),
        "z",
    ]
    is_known, ids = Transducer.compile(entries.items()).look_up(pa.array(words))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_transducer_shares_suffix_states_and_memory_maps_without_copying(tmp_path):
    entries = {
        stem + suffix: [ord(stem[0]), len(suffix)]
        for stem in ("walk", "talk", "balk")
        for suffix in ("ed", "ing")
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries.items()).to_bytes())
    transducer = Transducer.memory_map(str(tmp_path / "lexicon"))
    assert transducer.num_states == len(
        ["", "w", "wa", "wal", "walk", "walke", "walki", "walkin", "walked", "walked "]
    )
    assert not any(array.flags.owndata or array.flags.writeable for array in transducer)
    assert transducer.look_up(pa.array(entries.keys()))[1].to_pylist() == list(
        entries.values()
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.text(max_size=6) | st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer(library, vocabulary, texts):
    words = ["aa", "'s", "<|endoftext|>"]
    lexicon = Transducer.compile(
        zip(words, vocabulary.encode_words(pa.array(words)).to_pylist())
    )
    ids = encode_texts(pa.array(texts, pa.string()), vocabulary, lexicon)
    actual = zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist())
    assert list(actual) == [
        tokenize_with_reference(library, text)[::2] for text in texts
    ]


@pytest.mark.parametrize("lexicon_words", [0, 100])
def test_edge_cases_and_long_words_match_reference_with_and_without_lexicon(
    spark, library, vocabulary, lexicon_words
):
    long_text = prose(random.Random(0), 30_000, "bb")
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_FRAGMENTS),
        " ".join(EDGE_CASE_FRAGMENTS * 2),
        long_text,
        long_text.replace(" ", ""),
        "a" * 1_001,
    ]
    rows = [*enumerate(texts), *[(None, "The same row.")] * 2]
    encoded_df = encode(documents(spark, rows), vocabulary, lexicon_words)
    decoded_df = decode(encoded_df, vocabulary).select(
        "doc_id", "ids", "packed_ids", "decoded"
    )
    assert_rows(
        decoded_df,
        ((doc_id, *tokenize_with_reference(library, text)) for doc_id, text in rows),
    )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(None,), ([0, None, -1, 10**9, 49407],)], "ids array<int>"
    )
    assert_rows(
        decode(ids_df, vocabulary).select("decoded"), [("",), ("! <|endoftext|>",)]
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).count() == 0


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError):
        Vocabulary(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())


def test_bpe_round_trip_query_matches_reference(spark, sample_tables, library, answer):
    docs = read_table(spark, sample_tables, "documents").collect()
    expected = (
        (
            doc_id,
            len(ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, (ids, packed_ids, decoded) in (
            (row.doc_id, tokenize_with_reference(library, row.text)) for row in docs
        )
    )
    assert_rows(answer(queries.bpe_round_trip), expected)
