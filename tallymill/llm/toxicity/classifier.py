"""Train the toxicity model on labelled documents and score a corpus with it."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import apply_in_chunks
from tallymill.llm.rows import unwrap_rows, sanitize_utf8, wrap_rows
from tallymill.llm.selections import sample_labelled_texts
from tallymill.llm.toxicity.model import ToxicityModel

# Maps a batch of texts to one score in [0, 1] per text.
Scorer = Callable[[pa.Array], np.ndarray]

# A word's embeddings are computed once per chunk, so larger chunks reduce recomputation.
_CHUNK_BYTES = 2 << 20


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2_000,
    sample_bytes: int = 5 << 20,
    seed: int = 0,
) -> Scorer:
    """Train a scorer on the ``docs`` that appear in ``labels``, a table of ``doc_id`` and ``toxic`` (1 or 0).

    The model is fitted on a random sample of whole texts, at most ``sample_rows`` and ``sample_bytes`` per class.
    Null labels are ignored, and conflicting labels resolve to toxic. If the sample does not contain both classes,
    the scorer always returns 0.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic") == 1).alias("label")
    )
    sample = sample_labelled_texts(
        docs.select("doc_id", sanitize_utf8().alias("text")),
        sample_rows,
        sample_bytes,
        doc_labels,
    )
    is_toxic = sample["label"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return lambda texts: np.zeros(len(texts))
    return ToxicityModel.fit(sample["text"].combine_chunks(), is_toxic, seed).scores


def score_toxicity(
    docs: DataFrame, scorer: Scorer, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the maximum over a text's overlapping windows, and ``predicted``, 1 if ``score >= threshold``.

    Only ``text`` is read, so duplicate rows get the same result. A text that is null or has no letters scores 0.
    Long texts are not truncated, and empty input returns no rows.
    """
    score = apply_in_chunks(
        lambda texts: pa.array(scorer(texts).round(5)),
        "double",
        sanitize_utf8(),
        limit=_CHUNK_BYTES,
    )
    return unwrap_rows(
        wrap_rows(docs, score=score),
        score=F.col("score"),
        predicted=(F.col("score") >= threshold).cast("int"),
    )
