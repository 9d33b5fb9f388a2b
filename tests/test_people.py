"""Tests for graph algorithms, person co-occurrence and mention resolution. All person data is synthetic."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.operators import graphs
from tallymill.operators.text import people
from tallymill.operators.text.mentions import resolve_mentions
from tallymill.plans.names import person_mention_resolution, title_mention_rank
from tallymill.sources.lexicon import read_lexicon
from tests import brute_force
from tests.comparing import assert_rows
from tests.made_up import make_articles, make_df

TWO_WORD_NAME = re.compile("[А-ЯЁ][а-яё]{1,20} [А-ЯЁ][а-яё]{1,20}")


def _solve_pagerank(nodes, edges):
    """Compute exact PageRank scores by solving the linear system."""
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)), int)
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    out_degrees = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(nodes)
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return zip(
        nodes, adjacency.sum(axis=1).tolist(), out_degrees.tolist(), scores.tolist()
    )


@pytest.mark.query(run=title_mention_rank)
def test_title_ranks_match_exact_pagerank(result, tables):
    articles = [
        article
        for article in brute_force.load(tables, "articles")
        if TWO_WORD_NAME.fullmatch(article.title)
    ]
    titles = {article.title for article in articles}
    edges = set()
    for article in articles:
        tokens = brute_force.tokens(article.content)
        mentioned_titles = titles.intersection(map(" ".join, zip(tokens, tokens[1:])))
        edges |= {
            (article.title, target) for target in mentioned_titles - {article.title}
        }
    assert_rows(result, _solve_pagerank(sorted(titles), edges), tolerance=1e-7)


def test_pagerank_handles_cycles_chains_hubs_and_isolated_nodes(spark):
    nodes = list(range(100))
    edges = [
        (0, 1),
        (1, 0),
        (2, 3),
        (3, 4),
        (4, 2),
        *((node + 1, node) for node in range(4, 20)),
    ]
    edges += [(node, 0) for node in range(20, 90)]
    actual = graphs.page_rank(
        spark.range(100).toDF("node"),
        spark.createDataFrame(edges, "source long, target long"),
    )
    assert_rows(actual, _solve_pagerank(nodes, edges), tolerance=1e-7)


def test_pagerank_is_unchanged_by_hub_splitting(spark, monkeypatch):
    monkeypatch.setattr(graphs, "HUB_LINKS", 2)
    edges = [(0, 1), (0, 2), (0, 3), (3, 0)]
    actual = graphs.page_rank(
        spark.range(4).toDF("node"),
        spark.createDataFrame(edges, "source long, target long"),
    )
    assert_rows(actual, _solve_pagerank(range(4), edges), tolerance=1e-7)


def test_connected_components_of_long_shuffled_chain_and_hub(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(300, 400)),
        (500, 501),
        (501, 500),
    ]
    expected = [
        (node, min(component))
        for component in (chain, [999, *range(300, 400)], [500, 501])
        for node in component
    ]
    assert_rows(
        graphs.connected_components(
            spark.createDataFrame(edges, "one long, other long")
        ),
        expected,
    )


@pytest.mark.parametrize("few_articles", [0, 16])
def test_cooccurrence_counts_long_name_list_without_pair_explosion(
    spark, monkeypatch, few_articles
):
    monkeypatch.setattr(people, "PEOPLE_PER_TILE", 2)
    monkeypatch.setattr(people, "FEW_ARTICLES", few_articles)
    # Generating all pairs for this article would produce twenty billion rows.
    skewed_mentions = spark.range(200_000).selectExpr(
        "string(id) AS person", "0L AS article_id"
    )
    other_mentions = [
        *((person, 1) for person in ("1", "2", "3", "x", "y")),
        ("1", 2),
        ("2", 2),
        ("x", 2),
        ("y", 3),
    ]
    pairs = people.compute_cooccurrence(
        skewed_mentions.union(
            spark.createDataFrame(other_mentions, skewed_mentions.schema)
        )
    )
    expected = [
        ("1", "2", 3),
        ("1", "3", 2),
        ("2", "3", 2),
        ("1", "x", 2),
        ("2", "x", 2),
    ]
    assert_rows(pairs.select("person_a", "person_b", "shared_articles"), expected)


def test_grid_of_people_sharing_at_most_one_article_yields_no_candidate_pairs(spark):
    grid = spark.range(10_000).selectExpr(
        "string(id) person", "explode(array(id % 100, 100 + id DIV 100)) article_id"
    )
    mentions = people._with_prefix_cutoffs(grid, None)
    assert (
        people._find_rare_pairs(mentions).count()
        == people._find_frequent_candidates(mentions).count()
        == 0
    )


@pytest.mark.parametrize("one_in", [None, 3])
def test_cooccurrence_is_exact_for_rare_and_frequent_people(spark, one_in):
    rng = random.Random(5)
    articles_by_person = {
        f"p{index:02}": set(rng.sample(range(60), rng.randint(1, 40)))
        for index in range(50)
    }
    mentions = [
        (person, article)
        for person, articles in articles_by_person.items()
        for article in articles
    ]
    expected = [
        (
            a,
            b,
            len(articles_a & articles_b),
            len(articles_a),
            len(articles_b),
            len(articles_a & articles_b) / len(articles_a | articles_b),
        )
        for (a, articles_a), (b, articles_b) in itertools.combinations(
            articles_by_person.items(), 2
        )
        if len(articles_a & articles_b) >= 2
        and (
            not one_in
            or one_in * len(articles_a & articles_b) >= len(articles_a | articles_b)
        )
    ]
    actual = people.compute_cooccurrence(
        spark.createDataFrame(mentions, "person string, article_id long"), one_in
    )
    assert_rows(actual, expected)


def _count_mentions(spark, *contents, title="Статья"):
    articles = make_df(spark, "articles", make_articles(*contents)).withColumn(
        "title", F.lit(title)
    )
    return {
        row.person: row.mentions
        for row in resolve_mentions(articles, read_lexicon(spark)).collect()
    }


@pytest.mark.parametrize(
    "more, title, expected",
    [
        ("", "Статья", [4, 3]),
        ("с Александром Ивановым", "Статья", [8]),
        ("с Александром Ивановым и Александрой Ивановой", "Статья", [5, 4]),
        ("с Александром Ивановым", "Александра Иванова", [5, 3]),
    ],
)
def test_corpus_evidence_disambiguates_feminine_name_from_masculine_genitive(
    spark, more, title, expected
):
    actual = _count_mentions(
        spark, 4 * "Александр Иванов, ", 3 * "Александра Иванова, ", more, title=title
    )
    assert actual == dict(zip(["Александр Иванов", "Александра Иванова"], expected))


def test_name_with_patronymic_is_one_mention_and_tokens_are_not_double_counted(spark):
    patronymic_text = (
        3 * "Михаил Юрьевич Лермонтов, "
        + "о Михаиле Юрьевиче, Михаил Лермонтов, М. Ю. Лермонтов"
    )
    overlapping_text = 3 * "Фома Лукьян, Лукьян Зуев, " + "Фома Лукьян Зуев"
    actual = _count_mentions(spark, patronymic_text, overlapping_text)
    assert actual == {"Михаил Юрьевич Лермонтов": 6, "Фома Лукьян": 4, "Лукьян Зуев": 4}


def test_inflected_forms_disambiguate_given_name_from_common_word(spark):
    actual = _count_mentions(
        spark, 9 * "роман ", 4 * "Роман Зуев, " + 3 * "с Романом Зуевым, "
    )
    assert actual == {"Роман Зуев": 7}


def test_all_mention_types_resolve_to_correct_person(spark):
    contents = [
        "Иван Петров родился весной. Вчера Иван Петров говорил, а с Иваном Петровым спорили. И. Петров молчал.",
        "Павел Петров — врач. Петрова любят, и Павлу это известно. Вчера Петров ушёл, вчера и вчера, да и вчера.",
        "Где-то жил Петров, а ещё П.Петров.",
        "Трофим Зуев, Трофим Зуев и снова Трофим Зуев. Один раз назван Фома Лыков.",
        "О Зуеве писали.",
    ]
    assert_rows(
        resolve_mentions(
            make_df(spark, "articles", make_articles(*contents)), read_lexicon(spark)
        ),
        [
            ("Иван Петров", 4, 2, 1, 1, 0, 0, 1),
            ("Павел Петров", 5, 1, 0, 1, 2, 1, 2),
            ("Трофим Зуев", 4, 3, 0, 0, 1, 0, 2),
            (None, 1, 0, 0, 0, 1, 0, 1),
        ],
    )


def test_resolution_finds_people_in_held_out_titles(spark, sample_tables):
    articles = brute_force.load(sample_tables, "articles")
    corpus = " ".join(article.content or "" for article in articles)
    expected_people = {
        article.title
        for article in articles
        if TWO_WORD_NAME.fullmatch(article.title) and corpus.count(article.title) >= 3
    }
    actual = {
        row.person: row
        for row in person_mention_resolution(spark, sample_tables).collect()
    }
    assert len(expected_people & actual.keys()) >= 0.9 * len(expected_people) > 10
    for person in expected_people & actual.keys():
        assert actual[person].full_mentions == pytest.approx(
            corpus.count(person), rel=0.2, abs=1
        )
        assert actual[person].mentions == sum(actual[person][2:7])
