"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the directory of the standard tables. All stages
except the last preserve their input columns, including any extra ones. Every stage processes texts of any length
without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.bpe.encoding import encode
from tallymill.llm.language.identify import (
    UNDETERMINED,
    fit_language_tagger,
    identify_languages,
)
from tallymill.llm.mixing import mix_sources
from tallymill.llm.queries import SOURCE_WEIGHTS, load_default_vocabulary
from tallymill.llm.repeats.suffix_dedup import remove_repeated_bytes
from tallymill.llm.rows import protect_columns, restore_columns
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.tables import read_table
from tallymill.llm.words import WORD_PATTERN
from tallymill.scratch import materialize, temporary_folder
from tallymill.sources.parquet import repartition_small_scan

# Minimum fraction of a document's words that must be in its dominant language.
MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, and set ``lang`` to the predicted language.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but still classified.
    Duplicate rows are kept or dropped together. If no row has a ``lang`` label, the result is empty.
    """
    predictions = identify_languages(protect_columns(docs), fit_language_tagger(docs))
    accepted = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    )
    return restore_columns(accepted, lang=F.col("lang_pred"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster linked by a SimHash Hamming distance of at most 2.

    Duplicate rows are reduced to one. All null texts and texts without words form one cluster. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring, and drop documents left with no words by the removal.

    ``n_chars`` is recomputed. Null texts are kept as empty strings. Duplicate rows count as matches of each other.
    """
    deduplicated = remove_repeated_bytes(protect_columns(docs), min_bytes=200)
    remaining = deduplicated.filter(
        (F.col("n_removed") == 0) | F.col("kept_text").rlike(WORD_PATTERN)
    )
    return restore_columns(
        remaining, text=F.col("kept_text"), n_chars=F.length("kept_text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most three copies) to match source weights that cycle through 5, 2, 1.

    Copies keep the original ``doc_id``. A null source sorts last, a null text counts as zero words, and duplicate rows
    are sampled together.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_copies=3)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token ``ids``. Null and empty texts produce no tokens."""
    encoded = encode(docs, load_default_vocabulary(spark))
    return encoded.select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_folder(spark, "pipeline") as temp_dir:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = materialize(
                stage(spark, repartition_small_scan(docs), sf_dir),
                temp_dir if stage_number < len(STAGES) else None,
            )
    return docs
