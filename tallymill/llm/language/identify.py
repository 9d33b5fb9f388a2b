"""Train a language tagger on labelled documents and predict document- and segment-level languages."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    to_list_array,
    apply_in_chunks,
    lengths_to_row_indices,
    run_start_mask,
)
from tallymill.llm.language.tagger import Tagger
from tallymill.llm.learning import Sequences, scatter_add_rows
from tallymill.llm.rows import unwrap_fields, sanitize_utf8, wrap_rows
from tallymill.llm.selections import get_frequent_words, sample_labelled_texts

UNDETERMINED = "und"

_RESULT_TYPE = "struct<lang_pred: string, score: double, segments: array<struct<lang: string, n_words: long>>>"

# Inference is vectorized across a chunk's texts, one word position per step, so larger chunks need fewer steps overall.
_CHUNK_BYTES = 4 << 20

# Vote weight of a word with uniform language probabilities. Only matters if a text has no other words.
_MIN_VOTE_WEIGHT = 1e-6


def fit_language_tagger(
    docs: DataFrame,
    sample_rows: int = 500,
    sample_bytes: int = 256 << 10,
    lexicon_words: int = 5_000,
) -> Tagger:
    """Train a tagger on the ``text`` and ``lang`` columns of ``docs``, ignoring rows with a null ``lang``.

    Each language's lexicon is its ``lexicon_words`` most frequent words, counted over all rows. The weights are fitted
    on a random sample of whole texts, at most ``sample_rows`` and ``sample_bytes`` per language.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("label"), sanitize_utf8().alias("text")
    )
    return Tagger.fit(
        sample_labelled_texts(labelled, sample_rows, sample_bytes),
        get_frequent_words(labelled, lexicon_words),
    )


def _compute_vote_shares(
    word_probs: np.ndarray, row_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's vote share per language, weighting words by squared distance from the uniform distribution."""
    deviations = word_probs - 1 / word_probs.shape[1]
    weights = (
        np.einsum("wl,wl->w", deviations, deviations).astype(float) + _MIN_VOTE_WEIGHT
    )
    votes = scatter_add_rows(word_probs * weights[:, None], row_indices, num_texts)
    totals = votes.sum(axis=1, keepdims=True)
    return np.divide(votes, totals, out=votes, where=totals > 0)


def _identify(tagger: Tagger, texts: pa.Array) -> pa.StructArray:
    sequences = Sequences.of(texts)
    row_indices = lengths_to_row_indices(sequences.lengths)
    languages = pa.array([*tagger.languages, UNDETERMINED])
    word_probs = (
        tagger.probabilities(sequences)
        if tagger.languages
        else np.zeros((len(row_indices), 1))
    )
    shares = _compute_vote_shares(word_probs, row_indices, len(texts))
    predicted = np.where(sequences.lengths, shares.argmax(axis=1), len(languages) - 1)
    labels = word_probs.argmax(axis=1)
    run_starts = np.flatnonzero(run_start_mask(row_indices) | run_start_mask(labels))
    run_lengths = np.diff(run_starts, append=len(row_indices))
    runs = pa.StructArray.from_arrays(
        [languages.take(labels[run_starts]), run_lengths], ["lang", "n_words"]
    )
    segments = to_list_array(
        np.bincount(row_indices[run_starts], minlength=len(texts)), runs
    )
    scores = shares.max(axis=1).clip(0, 1).round(4)
    return pa.StructArray.from_arrays(
        [languages.take(predicted), scores, segments],
        ["lang_pred", "score", "segments"],
    )


def identify_languages(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Predict each document's language by running forward-backward over all its words that contain a letter.

    Adds ``lang_pred`` (the language with the largest expected share of those words), ``score`` (that share) and
    ``segments`` (the language and word count of each monolingual run, which locate code-switching). Words are
    weighted by confidence, so boilerplate common to all languages does not dominate the prediction.

    Only ``text`` is read, so duplicate rows get the same result. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the tagger has no languages. Ties go to the language that sorts first. Each text is
    processed as one sequence regardless of length. Empty input returns no rows.
    """
    rows = wrap_rows(docs, text=sanitize_utf8())
    return unwrap_fields(
        rows,
        apply_in_chunks(
            partial(_identify, tagger), _RESULT_TYPE, F.col("text"), limit=_CHUNK_BYTES
        ),
    )
