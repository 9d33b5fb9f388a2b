"""Tests for model quality on holdout data and for the absence of data leakage."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, datetime_to_millis
from tallymill.models.activity import cluster_by_activity
from tallymill.models.direction import predict_direction
from tallymill.models.name_discovery import score_names
from tallymill.models.topics import assign_main_topics
from tallymill.models.trade_side import impute_sides
from tallymill.plans import models as plans
from tallymill.sources.catalog import read_table
from tests import brute_force
from tests.brute_force import group_by, roc_area
from tests.comparing import assert_rows, collect_rows
from tests.made_up import Trade, make_articles, make_df
from tests.running import run_queries

HOLDOUT_START_MS = datetime_to_millis(plans.HOLDOUT_START)


@pytest.mark.query(run=plans.trade_side_imputation)
def test_side_is_imputed_for_every_trade_outside_training_set(result, tables):
    trades = brute_force.load_valid_trades(tables)
    holdout_trades = [
        trade
        for trade in trades
        if trade.is_buyer_maker is None or trade.timestamp >= HOLDOUT_START_MS
    ]
    assert_rows(
        result.select(["symbol", "trade_id", "actual"]),
        [(*trade[:2], trade.is_buyer_maker) for trade in holdout_trades],
    )
    assert all(
        0 < row.p_sell < 1 and (row.p_sell >= 0.5) == (row.predicted_side == "sell")
        for row in collect_rows(result)
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_side_imputation_beats_tick_rule_without_label_leakage(spark, sample_tables):
    tick_rule_hits = []
    for trades in group_by(
        brute_force.load_valid_trades(sample_tables), lambda trade: trade.symbol
    ).values():
        is_downtick = False
        for previous, trade in zip(trades[:1] + trades, trades):
            is_downtick = (
                is_downtick
                if trade.price == previous.price
                else trade.price < previous.price
            )
            if trade.timestamp >= HOLDOUT_START_MS and trade.is_buyer_maker is not None:
                tick_rule_hits.append(is_downtick == trade.is_buyer_maker)
    trades = read_table(spark, sample_tables, "trades")
    predictions, metrics = impute_sides(trades, HOLDOUT_START_MS)
    assert metrics["tick_rule_accuracy"] == pytest.approx(np.mean(tick_rule_hits))
    assert metrics["accuracy"] > metrics["tick_rule_accuracy"]
    flipped_trades = trades.withColumn(
        "is_buyer_maker",
        F.col("is_buyer_maker") != (F.col("timestamp") >= HOLDOUT_START_MS),
    )
    assert_rows(
        impute_sides(flipped_trades, HOLDOUT_START_MS).predictions.drop("actual"),
        collect_rows(predictions.drop("actual")),
    )


@pytest.mark.query(run=plans.next_candle_direction)
def test_every_holdout_candle_has_label_and_probability(result, tables):
    expected = []
    for symbol, trades in group_by(
        brute_force.load_valid_trades(tables), lambda trade: trade.symbol
    ).items():
        close_by_minute = {
            trade.timestamp // MINUTE_MS * MINUTE_MS: trade.price for trade in trades
        }
        closes = list(close_by_minute.values())
        labels = [
            *(next_close > close for close, next_close in zip(closes, closes[1:])),
            None,
        ]
        expected += [
            (symbol, minute, label)
            for minute, label in zip(close_by_minute, labels)
            if minute >= HOLDOUT_START_MS
        ]
    assert_rows(result.drop_columns("p_up"), expected)
    assert all(0 < row.p_up < 1 for row in collect_rows(result))


def test_direction_model_beats_buy_share_baseline_without_lookahead(
    spark, sample_tables
):
    trades = read_table(spark, sample_tables, "trades")
    predictions, metrics = predict_direction(trades, HOLDOUT_START_MS)
    labels, scores = zip(*collect_rows(predictions.dropna().select("went_up", "p_up")))
    assert metrics["roc_area"] == pytest.approx(roc_area(labels, scores), abs=1e-3)
    assert metrics["roc_area"] > metrics["buy_share_roc_area"] > 0.5
    cutoff_ms = HOLDOUT_START_MS + DAY_MS // 2
    truncated_predictions = predict_direction(
        trades.filter(F.col("timestamp") < cutoff_ms), HOLDOUT_START_MS
    ).predictions
    assert_rows(
        truncated_predictions.drop("went_up"),
        collect_rows(
            predictions.filter(F.col("open_time") < cutoff_ms).drop("went_up")
        ),
    )


@pytest.mark.query(run=plans.symbol_activity_clusters)
def test_activity_clustering_converges(result, tables):
    deduplicated_trades = {
        trade[:2]: trade for trade in brute_force.load_trades(tables)
    }
    hourly_counts = {
        symbol: np.bincount(
            [trade.timestamp // HOUR_MS % 24 for trade in trades], minlength=24
        )
        for symbol, trades in group_by(
            deduplicated_trades.values(), lambda trade: trade.symbol
        ).items()
    }
    rows = collect_rows(result)
    expected = [
        (symbol, counts.sum().item(), counts.argmax().item())
        for symbol, counts in hourly_counts.items()
    ]
    assert_rows(result.select(["symbol", "num_trades", "peak_hour"]), expected)
    profiles = {
        symbol: counts / counts.sum() for symbol, counts in hourly_counts.items()
    }
    clusters = group_by(rows, lambda row: row.cluster)
    assert sorted(clusters) == [0, 1, 2, 3]
    centroids = np.array(
        [
            np.mean([profiles[row.symbol] for row in clusters[cluster_id]], axis=0)
            for cluster_id in range(4)
        ]
    )
    for row in rows:
        distances = np.linalg.norm(centroids - profiles[row.symbol], axis=1)
        assert row.distance == pytest.approx(distances[row.cluster]) == distances.min()


@pytest.mark.parametrize("num_profiles", [1, 3])
def test_cluster_count_is_capped_by_distinct_profiles(spark, num_profiles):
    trades = [
        Trade(f"S{i}", 1, timestamp=min(i, num_profiles - 1) * HOUR_MS)
        for i in range(40)
    ]
    actual = (
        cluster_by_activity(make_df(spark, "trades", trades))
        .select("cluster", "distance")
        .distinct()
    )
    assert_rows(actual, [(cluster_id, 0.0) for cluster_id in range(num_profiles)])


def test_name_scores_beat_capitalization_baseline_without_label_leakage(
    spark, sample_tables
):
    articles = brute_force.load(sample_tables, "articles")
    token_counts = Counter(
        token for article in articles for token in brute_force.tokens(article.content)
    )
    entries_by_word = group_by(
        brute_force.load(sample_tables, "name_lexicon"), lambda entry: entry.word
    )
    candidates = [
        token
        for token, count in token_counts.items()
        if count > 5 and re.fullmatch("[А-ЯЁ][а-яё]{2,20}", token)
    ]
    known_names = {
        word
        for word, entries in entries_by_word.items()
        if all(entry.kind != "stop" for entry in entries)
    }
    rows = plans.name_discovery(spark, sample_tables).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (token, token_counts[token], token in known_names) for token in candidates
    )
    labels = [row.listed for row in rows]
    capitalization_ratios = [
        token_counts[row.token]
        / (token_counts[row.token] + token_counts[row.token.lower()])
        for row in rows
    ]
    assert roc_area(labels, [row.score for row in rows]) > roc_area(
        labels, capitalization_ratios
    )

    known_name_row = next(row for row in rows if row.listed)
    lexicon = read_table(spark, sample_tables, "name_lexicon").filter(
        F.col("word") != known_name_row.token
    )
    rescored = score_names(
        read_table(spark, sample_tables, "articles"), lexicon
    ).filter(F.col("token") == known_name_row.token)
    assert_rows(rescored.select("listed", "score"), [(False, known_name_row.score)])


def test_synthetic_topics_are_recovered(spark):
    rng = random.Random(4)
    vocabularies = {
        prefix: [prefix + letter + "ка" for letter in "бвгджзклмнпрстфхцчшщ"]
        for prefix in ("ра", "ми", "зо", "пу")
    }
    common_words = vocabularies.pop("пу")
    true_topics = rng.choices(list(vocabularies), k=150)
    contents = [
        " ".join(
            rng.choices(vocabularies[prefix], k=8) + rng.choices(common_words, k=30)
        )
        for prefix in true_topics
    ]
    articles = make_df(
        spark, "articles", make_articles(*contents, None, "небывалое слово")
    )
    rows = assign_main_topics(articles, num_topics=3).orderBy("article_id").collect()
    assert len({row.topic for row in rows[:-2]}) == 3
    for prefix, row in zip(true_topics, rows):
        assert set(row.topic_words.split()) <= set(vocabularies[prefix])
        assert row.topic_share > 0.9
    assert rows[-2][1:] == (None, None, None) and None not in rows[-1]


def test_topic_of_words_outside_top_20k_is_recovered(spark):
    vocabulary = [
        "".join(letters) for letters in itertools.product("абвгджзиклмно", repeat=4)
    ]
    common_words = vocabulary[:20_100]
    rare_words = vocabulary[-30:]
    contents = 6 * [" ".join(common_words[::2]), " ".join(common_words[1::2])] + 5 * [
        " ".join(rare_words)
    ]
    rows = (
        assign_main_topics(
            make_df(spark, "articles", make_articles(*contents)), num_topics=3
        )
        .orderBy("article_id")
        .collect()
    )
    assert len({row.topic for row in rows}) == 3
    assert all(
        set(row.topic_words.split()) <= set(rare_words) and row.topic_share > 0.9
        for row in rows[-5:]
    )


def test_topic_model_avoids_per_iteration_joins_and_is_independent_of_block_size(
    spark, monkeypatch
):
    rng = random.Random(5)
    vocabulary = ["".join(letters) for letters in itertools.product("абвгд", repeat=3)]
    contents = [
        " ".join(rng.choices(vocabulary[30 * (i % 3) :][:45], k=12)) for i in range(60)
    ]

    def query(session, _tables):
        return assign_main_topics(
            make_df(session, "articles", make_articles(*contents)), num_topics=3
        )

    single_block_run = run_queries(spark, "", [query])[query].result()
    assert not any("Join" in plan for plan in single_block_run.written_plans[:-1])
    monkeypatch.setattr("tallymill.models.topics.BLOCK_ENTRIES", 100)
    assert_rows(query(spark, ""), collect_rows(single_block_run.rows), tolerance=1e-6)


def test_topic_model_handles_three_article_corpus(spark):
    articles = make_df(
        spark, "articles", make_articles("река озеро", "река озеро море", "топор пила")
    )
    rows = assign_main_topics(articles, num_topics=2).orderBy("article_id").collect()
    assert rows[0].topic == rows[1].topic != rows[2].topic and rows[2].topic is not None
    assert assign_main_topics(articles).filter("topic IS NULL").isEmpty()


@pytest.mark.query(run=plans.article_topics)
def test_every_article_gets_one_topic_row(result, tables):
    has_word = re.compile(r"[а-яёА-ЯЁA-Za-z][^ \t-\r]*?[а-яёА-ЯЁA-Za-z]").search
    expected = [
        (article.article_id, bool(has_word(article.content or "")))
        for article in brute_force.load(tables, "articles")
    ]
    assert sorted(
        (row.article_id, row.topic is not None) for row in collect_rows(result)
    ) == sorted(expected)
    assert (
        1
        < len(
            {(row.topic, row.topic_words) for row in collect_rows(result.drop_null())}
        )
        <= 10
    )
