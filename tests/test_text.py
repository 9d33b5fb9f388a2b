"""Tests for tokenization, word report thresholds, and approximate word statistics."""

from collections import Counter

import pytest

from tallymill.functions import text
from tallymill.operators.text import abbreviations, names, words
from tallymill.operators.text.tokens import count_raw_tokens
from tallymill.plans.words import frequent_words_estimate, vocabulary_size_estimate
from tallymill.sources.lexicon import read_lexicon
from tests import brute_force
from tests.comparing import assert_rows, collect_rows
from tests.made_up import make_articles, make_df


def _articles(spark, *contents):
    return make_df(spark, "articles", make_articles(*contents))


def _word_counts(spark, *contents):
    return words.word_counts(count_raw_tokens(_articles(spark, *contents)))


def test_strips_disallowed_characters_without_splitting_tokens(spark):
    assert_rows(
        words.vocabulary(
            _articles(
                spark, "кто-то Ёлка, Spark4 abcабв 1990г. Ёлка", "не\u00a0раз\vЁлка"
            )
        ),
        [
            ("ктото", "ктото", True, False, 1, 1),
            ("Ёлка", "елка", True, False, 3, 2),
            ("Spark", "spark", False, True, 1, 1),
            ("abcабв", "abcабв", False, False, 1, 1),
            ("нераз", "нераз", True, False, 1, 1),
        ],
    )


@pytest.mark.parametrize(
    "keep", [text.WORD_CHARACTERS, text.ABBREVIATION_CHARACTERS, text.NAME_CHARACTERS]
)
def test_tokenizer_keeps_exactly_the_allowed_characters(spark, keep):
    content = "".join(
        f"{chr(code_point)}ж" for code_point in [*range(0x3100), 0xFEFF, 0x1F642]
    )
    (actual_tokens,) = (
        _articles(spark, content).select(text.tokens("content", keep)).first()
    )
    assert actual_tokens == brute_force.tokens(content, keep)


def test_breaks_ties_in_lexicographic_order(spark):
    counts_df = _word_counts(spark, "сад дом zeta Beta")
    assert collect_rows(words.longest_word(counts_df)) == [("дом", 3)]
    assert collect_rows(words.top_latin_word(counts_df)) == [("beta", 1)]


def test_both_capitalization_thresholds_are_exclusive(spark):
    counts_df = _word_counts(
        spark,
        11 * "Река "
        + 10 * "река "
        + 11 * "Гора "
        + 11 * "гора "
        + 10 * "ПОЛЕ "
        + "поле",
    )
    assert_rows(words.capitalized_words(counts_df), [("река", 11, 21)])
    assert_rows(
        words.capitalized_words(counts_df, threshold_on="total_count"),
        [("река", 11, 21), ("поле", 10, 11)],
    )


def test_short_abbreviations_require_short_lowercase_stem_and_count_above_ten(spark):
    raw_counts_df = count_raw_tokens(
        _articles(spark, 11 * "др. т.е. г.Ом 1990г. Пр. года. " + 10 * "см. ")
    )
    assert_rows(
        abbreviations.find_short_abbreviations(raw_counts_df),
        [("др.", 11), ("т.е.", 11), ("г.Ом", 11), ("г.", 11)],
    )


def test_names_require_count_above_five_and_exclude_stop_words(spark):
    articles_df = _articles(
        spark, *6 * ["Иван Петров и Однако Олег"], *5 * ["Анна Попова"]
    )
    lexicon = read_lexicon(spark)
    assert_rows(
        names.count_lexicon_names(count_raw_tokens(articles_df), lexicon),
        [("Иван", 6), ("Петров", 6)],
    )
    assert_rows(names.full_names(articles_df, lexicon), [("Иван Петров", 6)])


def _count_words(tables):
    """Return exact occurrence counts keyed by (script, normalized word)."""
    word_counts = Counter()
    for article in brute_force.load(tables, "articles"):
        for token in brute_force.tokens(article.content, "A-Za-z"):
            latin_count = sum(letter.isascii() for letter in token)
            script = (
                "russian"
                if not latin_count
                else "latin" if latin_count == len(token) else "mixed"
            )
            word_counts[script, token.lower().replace("ё", "е")] += len(token) > 1
    return +word_counts


@pytest.mark.query(run=vocabulary_size_estimate)
def test_vocabulary_estimates_are_within_tolerance_and_totals_are_exact(result, tables):
    word_counts = _count_words(tables)
    groups = brute_force.group_by(word_counts, lambda key: (key[0], len(key[1])))
    groups |= brute_force.group_by(word_counts, lambda key: (key[0], 0))
    rows = collect_rows(result)
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, sum(map(word_counts.get, group))) for key, group in groups.items()
    )
    assert all(
        row.distinct_estimate == pytest.approx(len(groups[row[:2]]), rel=0.03)
        for row in rows
    )


@pytest.mark.query(run=frequent_words_estimate)
def test_estimate_includes_all_frequent_words_and_excludes_rare_words(result, tables):
    word_counts = _count_words(tables)
    script_totals = Counter()
    for (script, _), count in word_counts.items():
        script_totals[script] += count

    def get_frequent_words(min_share):
        return {
            key
            for key, count in word_counts.items()
            if key[0] != "mixed" and count >= min_share * script_totals[key[0]]
        }

    rows = collect_rows(result)
    assert (
        get_frequent_words(0.002)
        <= {row[:2] for row in rows}
        <= get_frequent_words(0.001)
    )
    for row in rows:
        assert row.script_total == script_totals[row.script]
        assert (
            abs(row.count_estimate - word_counts[row[:2]]) <= 0.0005 * row.script_total
        )
