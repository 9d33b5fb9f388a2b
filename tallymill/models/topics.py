"""Topic modeling using latent semantic analysis with a varimax rotation.

Each article is represented as a weighted, L2-normalized vector of its distinct normalized words. Subspace iteration
finds the top singular vectors in a few passes, and varimax rotates them into sparse components, which are the topics
(Rohe and Zeng, "Vintage Factor Analysis with Varimax Performs Statistical Inference", 2023). Unlike LDA or k-means,
this is largely insensitive to initialization.

The model is a table with a ``vector`` for every word in the corpus. Articles are partitioned into blocks of bounded
size, and each pass shuffles a word's vector once to every block that uses it and once back. Only matrices whose size
depends on the number of topics are collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.functions import text
from tallymill.scratch import materialize, temporary_folder

# Document frequency at which a word gets half its IDF weight; rarer words are mostly noise.
HALF_WEIGHT_ARTICLES = 3

NUM_PASSES = 5
OVERSAMPLING_DIMENSIONS = 14
ROTATION_STEPS = 100

# Eigenvalues below this fraction of the largest are treated as rounding error.
_EPSILON = 1e-12

# Approximate maximum number of (article, word) entries per task.
BLOCK_ENTRIES = 4_000_000


class _DocumentTermMatrix(NamedTuple):
    """Sparse matrix: ``articles`` has ``block`` and word indices (``places``); ``words`` has ``weight`` and ``blocks``."""

    articles: DataFrame
    words: DataFrame


def _index_block_words(block: pa.Table) -> pa.Table:
    """Return a row per word with its count (``uses``) and a row per article with sorted-vocabulary indices (``places``)."""
    block = block.sort_by("article_id")
    word_lists = block["words"].combine_chunks()
    encoded = word_lists.flatten().dictionary_encode()
    word_indices = (pc.rank(encoded.dictionary).to_numpy() - 1).astype(np.int32)[
        encoded.indices.to_numpy()
    ]
    ids = pc.run_end_encode(block["article_id"].combine_chunks())
    offsets = word_lists.offsets.to_numpy()[np.r_[0, ids.run_ends.to_numpy()]]
    articles = pa.table(
        {
            "article_id": ids.values,
            "places": pa.ListArray.from_arrays(offsets, word_indices),
        }
    )
    words = pa.table(
        {"word": encoded.dictionary, "uses": np.bincount(encoded.indices.to_numpy())}
    )
    rows = pa.concat_tables([articles, words], promote_options="default")
    return rows.append_column("block", pa.repeat(block["block"][0], rows.num_rows))


def _build_document_term_matrix(
    articles: DataFrame, work_dir: str
) -> _DocumentTermMatrix | None:
    """Build the matrix, or return None if there are no words. Very common and very rare words get small nonzero weights."""
    normalized_text = text.normalized(text.clean_text("content", text.WORD_CHARACTERS))
    words = F.filter(
        F.array_distinct(text.split_tokens(normalized_text)),
        lambda token: text.is_word(token),
    )
    article_words = materialize(
        articles.select("article_id", words.alias("words")), work_dir
    )
    num_articles, num_entries = article_words.selectExpr(
        "count(*)", "sum(array_size(words))"
    ).first()
    if not num_entries:
        return None
    min_blocks = min(
        articles.sparkSession.sparkContext.defaultParallelism,
        4 * num_entries // BLOCK_ENTRIES,
    )
    block = F.pmod(
        F.xxhash64("article_id"),
        max(math.ceil(num_entries / BLOCK_ENTRIES), min_blocks),
    )
    blocks = (
        article_words.where("array_size(words) > 0")
        .withColumn("block", block.cast("int"))
        .groupBy("block")
    )
    schema = f"{article_words.select('article_id').schema.toDDL()}, places array<int>, word string, uses bigint, block int"
    indexed = materialize(
        blocks.applyInArrow(lambda rows: _index_block_words(rows), schema), work_dir
    )
    doc_freq = F.sum("uses")
    weight = F.log((num_articles + 1) / doc_freq) / (
        1 + (HALF_WEIGHT_ARTICLES / doc_freq) ** 2
    )
    vocabulary = indexed.where("word IS NOT NULL").groupBy("word")
    return _DocumentTermMatrix(
        indexed.where("word IS NULL AND article_id IS NOT NULL").select(
            "block", "article_id", "places"
        ),
        vocabulary.agg(weight.alias("weight"), F.collect_list("block").alias("blocks")),
    )


def _as_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _as_vectors(matrix: np.ndarray) -> pa.ListArray:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _sum_vectors_by_target(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, num_targets: int
) -> np.ndarray:
    """Sum ``vectors[sources]`` grouped by ``targets``, returning ``num_targets`` rows."""
    return np.column_stack(
        [
            np.bincount(targets, column[sources], num_targets)
            for column in np.ascontiguousarray(vectors.T)
        ]
    )


class _MatrixBlock:
    """The matrix block processed by one task: a subset of ``articles`` and all their ``words``."""

    def __init__(self, articles: pa.Table, words: pa.Table):
        self.articles = articles
        self.words = words.sort_by("word")
        word_indices = articles["places"].combine_chunks()
        self._places = word_indices.flatten().to_numpy().astype(np.intp)
        self._owners = word_indices.value_parent_indices().to_numpy()
        self._weights = self.words["weight"].to_numpy()[:, None]
        self._lengths = np.sqrt(
            _sum_vectors_by_target(
                self._weights**2, self._places, self._owners, len(articles)
            )
        )

    def to_articles(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted sum of word ``vectors`` for each article."""
        return (
            _sum_vectors_by_target(
                vectors * self._weights, self._places, self._owners, len(self.articles)
            )
            / self._lengths
        )

    def to_words(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted sum of article ``vectors`` for each word."""
        return (
            _sum_vectors_by_target(
                vectors / self._lengths, self._owners, self._places, len(self.words)
            )
            * self._weights
        )


def _apply_per_block(
    articles: DataFrame,
    words: DataFrame,
    func: Callable[[_MatrixBlock], pa.Table],
    schema: str,
) -> DataFrame:
    """Replicate each word to its ``blocks`` and apply ``func`` to every block that has articles."""
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    replicated_words = words.withColumn("block", F.explode("blocks")).drop("blocks")
    blocks = articles.groupBy("block").cogroup(replicated_words.groupBy("block"))
    return blocks.applyInArrow(
        lambda article_rows, word_rows: (
            func(_MatrixBlock(article_rows, word_rows))
            if article_rows.num_rows
            else empty_table
        ),
        schema,
    )


def _compute_word_vectors(
    articles: DataFrame,
    words: DataFrame,
    num_dims: int,
    basis: np.ndarray | None = None,
) -> DataFrame:
    """Run one subspace iteration from the article vectors, or from the word vectors projected onto ``basis`` if given."""

    def compute_partial_vectors(block: _MatrixBlock) -> pa.Table:
        if basis is None:
            article_vectors = _as_matrix(block.articles["vector"])
        else:
            article_vectors = block.to_articles(
                _as_matrix(block.words["vector"]) @ basis
            )
        vectors = _as_vectors(block.to_words(article_vectors))
        return block.words.select(["block", "word", "weight"]).append_column(
            "vector", vectors
        )

    partial_vectors = _apply_per_block(
        articles,
        words,
        compute_partial_vectors,
        "block int, word string, weight double, vector array<double>",
    )
    vector_sum = F.expr(
        f"array({', '.join(f'sum(vector[{dim}])' for dim in range(num_dims))}) AS vector"
    )
    return partial_vectors.groupBy("word", "weight").agg(
        F.collect_list("block").alias("blocks"), vector_sum
    )


def _compute_article_vectors(articles: DataFrame, words: DataFrame) -> DataFrame:
    def project_articles(block: _MatrixBlock) -> pa.Table:
        vectors = _as_vectors(block.to_articles(_as_matrix(block.words["vector"])))
        return pa.table({"article_id": block.articles["article_id"], "vector": vectors})

    return _apply_per_block(
        articles,
        words,
        project_articles,
        f"{articles.select('article_id').schema.toDDL()}, vector array<double>",
    )


def _multiply_vectors(words: DataFrame, matrix: np.ndarray) -> DataFrame:
    def multiply(vectors: pa.Array) -> pa.Array:
        return _as_vectors(_as_matrix(vectors) @ matrix)

    return words.withColumn("vector", F.arrow_udf(multiply, "array<double>")("vector"))


def _compute_gram_matrix(
    words: DataFrame,
    num_features: int,
    feature_func: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Compute the Gram matrix of the features that ``feature_func`` derives from the word vectors."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (feature_func(_as_matrix(batch["vector"])) for batch in batches)
        total = sum(
            (matrix.T @ matrix for matrix in matrices),
            np.zeros((num_features, num_features)),
        )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (
        words.select("vector")
        .mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return (
        cells.toArrow()
        .sort_by("cell")[1]
        .to_numpy()
        .reshape(num_features, num_features)
    )


def _compute_whitening_matrix(words: DataFrame, num_dims: int) -> np.ndarray:
    """Return the matrix that orthonormalizes the word vector columns, ordered by descending eigenvalue."""
    eigenvalues, eigenvectors = (
        np.flip(part, axis=-1)
        for part in np.linalg.eigh(_compute_gram_matrix(words, num_dims))
    )
    is_significant = eigenvalues > _EPSILON * eigenvalues[0]
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _varimax(words: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Rotate ``basis`` toward sparse word loadings and flip signs so the dominant loadings are positive.

    The varimax criterion is a fourth-degree polynomial, so the moments are computed once and reused in every iteration.
    """
    num_dims = basis.shape[1]

    def compute_pairwise_products(vectors: np.ndarray) -> np.ndarray:
        loadings = np.pad(vectors @ basis, ((0, 0), (0, 1)), constant_values=1)
        return np.einsum("wa,wb->wab", loadings, loadings).reshape(len(vectors), -1)

    moments = _compute_gram_matrix(
        words, (num_dims + 1) ** 2, compute_pairwise_products
    ).reshape([num_dims + 1] * 4)[:num_dims, :num_dims, :num_dims]
    rotation = np.eye(num_dims)
    for _ in range(ROTATION_STEPS):
        rotated_moments = np.einsum(
            "abcd,at,bt,ct->dt", moments, rotation, rotation, rotation, optimize=True
        )
        u, _, vt = np.linalg.svd(rotated_moments[:num_dims])
        rotation = u @ vt
    return basis @ rotation * np.where(rotated_moments[num_dims] < 0, -1, 1)


def _fit(
    matrix: _DocumentTermMatrix, num_topics: int, seed: int, work_dir: str
) -> DataFrame:
    """Fit the topic weights of each word. A very small corpus may yield fewer than ``num_topics`` topics."""
    num_dims = num_topics + OVERSAMPLING_DIMENSIONS
    random_init_sql = ", ".join(
        f"xxhash64({seed}, {dim}, article_id) / {2.0**63}" for dim in range(num_dims)
    )
    articles = matrix.articles.selectExpr("*", f"array({random_init_sql}) AS vector")
    words = matrix.words
    basis = None
    for _ in range(NUM_PASSES):
        words = materialize(
            _compute_word_vectors(articles, words, num_dims, basis), work_dir
        )
        basis = _compute_whitening_matrix(words, num_dims)
        articles, num_dims = matrix.articles, basis.shape[1]
    return materialize(
        _multiply_vectors(words, _varimax(words, basis[:, :num_topics])), work_dir
    )


def _build_topic_labels(topics: DataFrame, words_per_topic: int) -> DataFrame:
    weights = topics.select("word", F.posexplode("vector").alias("topic", "weight"))
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    )
    top_words = weights.withColumn("place", rank).where(
        F.col("place") <= words_per_topic
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(sorted_words, " ").alias("topic_words")
    )


def assign_main_topics(
    articles: DataFrame, num_topics: int = 10, words_per_topic: int = 10, seed: int = 0
) -> DataFrame:
    """Return the main ``topic``, its ``topic_share`` and its ``topic_words`` for each ``article_id``.

    The full vocabulary is used. The three columns are null only for articles with no words.
    """
    with temporary_folder(articles.sparkSession, "topics") as work_dir:
        matrix = _build_document_term_matrix(articles, work_dir)
        if matrix is None:
            return articles.selectExpr(
                "article_id",
                "int(NULL) AS topic",
                "double(NULL) AS topic_share",
                "string(NULL) AS topic_words",
            )
        topics = _fit(matrix, num_topics, seed, work_dir)
        sum_of_squares_sql = "aggregate(vector, 0D, (total, reach) -> total + pow(greatest(reach, 0), 2))"
        assigned = _compute_article_vectors(matrix.articles, topics).selectExpr(
            "article_id",
            "int(array_position(vector, array_max(vector))) - 1 AS topic",
            f"zeroifnull(try_divide(pow(greatest(array_max(vector), 0), 2), {sum_of_squares_sql})) AS topic_share",
        )
        labelled = assigned.join(
            F.broadcast(_build_topic_labels(topics, words_per_topic)), "topic"
        )
        return materialize(
            articles.select("article_id").join(labelled, "article_id", "left")
        )
