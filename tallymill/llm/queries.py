"""Predefined queries: each applies one operator to a full standard table and reports large values as hash digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.bpe.encoding import encode, read_vocabulary
from tallymill.llm.bpe.vocabulary import Vocabulary
from tallymill.llm.language.identify import fit_language_tagger, identify_languages
from tallymill.llm.mixing import plan_mix, round_robin_weights
from tallymill.llm.quality.rules import evaluate_quality
from tallymill.llm.repeats.substring_dedup import remove_repeated_words
from tallymill.llm.repeats.suffix_dedup import remove_repeated_bytes
from tallymill.llm.search import quantize_embeddings, top_inner_products
from tallymill.llm.simhash import near_duplicate_groups
from tallymill.llm.tables import read_documents, read_table
from tallymill.llm.toxicity.classifier import fit_toxicity_classifier, score_toxicity
from tallymill.llm.words import WORD_PATTERN

SOURCE_WEIGHTS = round_robin_weights([5, 2, 1])


def load_default_vocabulary(
    spark: SparkSession, folder: str | None = None
) -> Vocabulary:
    """Load the word-level BPE vocabulary from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    folder_uri = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    return read_vocabulary(spark, f"{folder_uri}/word_bpe_49k.json")


def _sha256(column: str) -> Column:
    return F.sha2(column, 256)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the per-document sampling plan for a corpus-sized mix with round-robin source weights of 5, 2 and 1."""
    plan = plan_mix(
        read_documents(spark, tables), SOURCE_WEIGHTS, share=1.0, max_copies=3
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """For every 50th vector, return the top 5 other vectors by inner product, after quantizing to steps of 1/256."""
    vectors = quantize_embeddings(read_table(spark, tables, "embeddings"), scale=256)
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id % 50 = 0 AND query.vec_id != other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoffs certified for its language."""
    evaluated = evaluate_quality(
        read_documents(spark, tables),
        read_table(spark, tables, "labels"),
        stratum="lang",
    )
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *signal_columns, "base_failed", "kept", failed_rules
    )


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return encode(
        read_documents(spark, tables), load_default_vocabulary(spark), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256("packed_ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex SimHash (3-word shingles) and its component's minimum id (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_documents(spark, tables), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document for toxicity, using a model trained without the ``held_out`` third of the documents."""
    docs = read_documents(spark, tables)
    held_out = _in_fold(1, 3)
    classifier = fit_toxicity_classifier(
        docs.filter(~held_out), read_table(spark, tables, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, classifier, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def suffix_array_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 200-byte sequences duplicated in the corpus, and return per-document counts and a digest of the result."""
    deduplicated = remove_repeated_bytes(read_documents(spark, tables), min_bytes=200)
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove word 13-grams found in an earlier document, and return per-document counts and a digest of the result."""
    deduplicated = remove_repeated_words(read_documents(spark, tables), window=13)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
), judged AS (
    SELECT *, len(run) = 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS borrowed FROM windows
), covered AS (
    SELECT *, bool_or(borrowed) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, using a model trained without the ``held_out`` quarter of the documents."""
    docs = read_documents(spark, tables)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_tagger(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
