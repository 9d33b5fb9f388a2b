"""Network analysis of the people in a corpus: co-occurrence, clustering and centrality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.operators.graphs import connected_components, page_rank
from tallymill.operators.joins import join_summary
from tallymill.operators.text.names import (
    filter_by_lexicon,
    extract_title_case_bigrams,
    remove_stop_words,
)
from tallymill.scratch import materialize

# Join keys with more people than this are salted to spread the work across tasks.
PEOPLE_PER_TILE = 200

# People mentioned in at most this many articles are considered rare and are joined on article pairs.
FEW_ARTICLES = 16


def extract_person_mentions(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return distinct (``person``, ``article_id``) rows. A person is a lexicon given name plus a title-case word."""
    bigrams = filter_by_lexicon(
        extract_title_case_bigrams(articles, "article_id"), lexicon, "token", ("given",)
    )
    return (
        remove_stop_words(bigrams, lexicon, "next_token")
        .selectExpr("name AS person", "article_id")
        .distinct()
    )


def _with_prefix_cutoffs(
    mentions: DataFrame, inverse_min_jaccard: int | None
) -> DataFrame:
    """Add ``crowd`` (people per article), ``articles`` (articles per person) and ``cut`` (prefix filter cutoff).

    Each person's articles are ordered by ``crowd``. The suffix starting at the cutoff is too short to produce a match
    on its own: one article, or less than ``1 / inverse_min_jaccard`` of the total. ``cut.size`` is the suffix length,
    and ``is_cut`` flags the mentions in the suffix.
    """
    sized_mentions = join_summary(
        mentions,
        mentions.groupBy("article_id").agg(F.count("*").alias("crowd")),
        "article_id",
    )
    # Each window partition has one row per distinct crowd value, regardless of the person's mention count.
    person_window = Window.partitionBy("person")
    count = F.count("*")
    size_groups = sized_mentions.groupBy("person", "crowd").agg(
        F.sum(count).over(person_window).alias("articles"),
        F.struct(
            "crowd", F.max("article_id").alias("article_id"), F.expr("1L AS size")
        ).alias("last"),
        F.min("article_id").alias("article_id"),
        F.sum(count).over(person_window.orderBy(F.desc("crowd"))).alias("size"),
    )
    is_prunable = (
        F.col("size") * inverse_min_jaccard < F.col("articles")
        if inverse_min_jaccard
        else F.lit(False)
    )
    cutoff = F.least(
        F.max("last"),
        F.min(F.when(is_prunable, F.struct("crowd", "article_id", "size"))),
    )
    person_cutoffs = size_groups.groupBy("person").agg(
        F.max("articles").alias("articles"), cutoff.alias("cut")
    )
    in_suffix = F.expr("(crowd, article_id) >= (cut.crowd, cut.article_id)")
    return join_summary(sized_mentions, person_cutoffs, "person").withColumn(
        "is_cut", in_suffix
    )


def _count_pairs(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Count the ``keys`` shared by each pair of people (``a`` in ``left``, ``b`` in ``right``) with a salted join."""
    salt_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / PEOPLE_PER_TILE).alias("tiles")
    )
    left, right = (join_summary(side, salt_counts, keys) for side in (left, right))
    left = left.selectExpr(
        *keys, "pmod(xxhash64(person), tiles) AS tile", "(person, articles, cut) AS a"
    )
    right = right.selectExpr(
        *keys, "explode(sequence(0, tiles - 1)) AS tile", "(person, articles, cut) AS b"
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_canonical_pair = f"a.person < b.person OR a.articles > {FEW_ARTICLES} AND b.articles <= {FEW_ARTICLES}"
    pairs = (
        left.repartition(num_partitions, *keys, "tile")
        .join(right, [*keys, "tile"])
        .filter(is_canonical_pair)
    )
    return pairs.groupBy("a", "b").count()


def _find_rare_pairs(mentions: DataFrame) -> DataFrame:
    """Self-join rarely mentioned people on article pairs, so every match shares at least two articles."""
    rare_people = mentions.filter(F.col("articles") <= FEW_ARTICLES).groupBy(
        "person", "articles", "cut"
    )
    article_lists = rare_people.agg(F.collect_list("article_id").alias("named_in"))
    article_pairs = article_lists.withColumn("one", F.explode("named_in")).withColumn(
        "other", F.explode("named_in")
    )
    article_pairs = article_pairs.filter("one < other")
    # People who share n articles match on n * (n - 1) / 2 article pairs.
    return _count_pairs(article_pairs, article_pairs, ["one", "other"]).selectExpr(
        "a", "b", "ceil(sqrt(2 * count)) AS count"
    )


def _find_frequent_candidates(mentions: DataFrame) -> DataFrame:
    """Find candidate pairs whose prefixes share an article and that include a frequently mentioned person."""
    prefix_mentions = mentions.filter("NOT is_cut")
    return _count_pairs(
        prefix_mentions.filter(F.col("articles") > FEW_ARTICLES),
        prefix_mentions,
        ["article_id"],
    )


def _add_suffix_counts(candidates: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add each pair's remaining shared articles to ``count``. These are all in the suffix with the lower cutoff."""
    suffix_mentions = mentions.filter("is_cut").selectExpr(
        "person AS lower", "article_id"
    )
    return (
        candidates.withColumn("lower", F.expr("IF(a.cut < b.cut, a.person, b.person)"))
        .join(suffix_mentions, "lower")
        .withColumn("person", F.expr("IF(lower = a.person, b.person, a.person)"))
        .join(
            mentions.selectExpr("article_id", "person", "true AS shared"),
            ["article_id", "person"],
            "left",
        )
        .groupBy("a", "b")
        .agg((F.max("count") + F.count("shared")).alias("count"))
    )


def compute_cooccurrence(
    mentions: DataFrame, inverse_min_jaccard: int | None = None
) -> DataFrame:
    """Return pairs of people who share at least two articles, with that count and Jaccard similarity (``overlap``).

    If ``inverse_min_jaccard`` is set, keep only pairs with ``overlap >= 1 / inverse_min_jaccard``. This is an exact
    set similarity join that handles small and large sets separately (Deng, Tao and Li, 2018). Large sets are prefix
    filtered, so articles with long lists of names generate few false-positive candidates.
    """

    def filter_by_jaccard(pairs: DataFrame, shared_count_expr: str) -> DataFrame:
        return (
            pairs.filter(
                f"{inverse_min_jaccard + 1} * {shared_count_expr} >= a.articles + b.articles"
            )
            if inverse_min_jaccard
            else pairs
        )

    mentions = materialize(
        _with_prefix_cutoffs(materialize(mentions), inverse_min_jaccard)
    )
    upper_bound = "least(a.articles, b.articles, count + least(a.cut, b.cut).size)"
    pairs = _add_suffix_counts(
        filter_by_jaccard(_find_frequent_candidates(mentions), upper_bound), mentions
    ).union(_find_rare_pairs(mentions))
    return filter_by_jaccard(pairs.filter("count >= 2"), "count").selectExpr(
        "least(a, b).person AS person_a",
        "greatest(a, b).person AS person_b",
        "count AS shared_articles",
        "least(a, b).articles AS articles_a",
        "greatest(a, b).articles AS articles_b",
        "count / (a.articles + b.articles - count) AS overlap",
    )


def cluster_people(mentions: DataFrame, inverse_min_jaccard: int = 6) -> DataFrame:
    """Cluster people into connected components of the co-occurrence graph, excluding people with no edges.

    An edge requires at least two shared articles and a Jaccard similarity of at least ``1 / inverse_min_jaccard``.
    Each component (``circle``) is labeled with its first member in code point order.
    """
    edges = materialize(
        compute_cooccurrence(mentions, inverse_min_jaccard).select(
            "person_a", "person_b"
        )
    )
    components = connected_components(edges).toDF("person", "circle")
    component_sizes = components.groupBy("circle").agg(
        F.count("*").alias("circle_size")
    )
    endpoints = edges.selectExpr("explode(array(person_a, person_b)) AS person")
    degrees = endpoints.groupBy("person").agg(F.count("*").alias("num_links"))
    return join_summary(components, component_sizes, "circle").join(degrees, "person")


def compute_title_pagerank(articles: DataFrame) -> DataFrame:
    """Compute PageRank for articles titled with a two-word name, treating mentions of other such titles as edges."""
    word_pattern = text.title_case_pattern(2)
    person_articles = articles.filter(
        F.col("title").rlike(rf"\A{word_pattern} {word_pattern}\z")
    )
    titles = person_articles.select(F.col("title").alias("node")).distinct()
    edges = (
        extract_title_case_bigrams(person_articles, "title")
        .selectExpr("title AS source", "name AS target")
        .filter("source != target")
        .distinct()
        .join(titles.toDF("target"), "target", "left_semi")
    )
    return page_rank(titles, materialize(edges)).withColumnRenamed("node", "title")
