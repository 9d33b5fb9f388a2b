"""Resolve name variants to people and count mentions per person.

People are extracted from the corpus itself: a given name, an optional patronymic and a surname, with enough evidence
from the lexicon or from frequency alone. Words are matched by stem, which merges their grammatical cases. A man and a
woman whose names have the same stems are treated as separate people if the corpus has evidence of both.

A partial mention (a surname, a given name with or without its patronymic, or an initial with a surname) resolves to
the matching person most often named in full in the same article, falling back to the only match in the corpus. If the
corpus has several matches, it is counted as unresolved under a null person. Mentions never overlap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.operators.joins import join_summary
from tallymill.operators.text.names import remove_stop_words
from tallymill.operators.text.tokens import clean_token_counts, count_raw_tokens
from tallymill.operators.versions import get_latest_records
from tallymill.scratch import materialize

# Russian case endings: adjectival surname endings, instrumental and prepositional endings, and final vowels.
_ENDING_PATTERN = "[ое]го|[оеыи]м|[аеиоуыэюяйь]"
# The vowel that drops out when a name like Павел or Кравец is inflected.
_FLEETING_VOWEL_PATTERN = "(?<=...)е(?=[лц]$)"
# Matches the stem of a patronymic.
_PATRONYMIC_PATTERN = "(?:[ое]вич|ьич|[ое]вн|ичн)$"

# Gender and case implied by a full name's endings. The first match wins; unmatched names stay unclassified.
_INFLECTION_PATTERNS = {
    "feminine": r"(?:[ое]вн|ичн)\S+ \S+$|(?:[оеё]в|[иы]н|[сц]к)(?:о[йю]|ая|ую)$",
    "feminine or genitive": r"^\S+[ая] \S+(?:[оеё]в|[иы]н)а$",
    "masculine": "(?:[оеё]в|[иы]н|[сц]кий)$",
    "masculine inflected": "(?:[оеыи]м|[ое](?:го|му)|(?:[оеё]в|[иы]н)е)$",
}

_TITLE_CASE_WORD_PATTERN = f"[{text.RUSSIAN_UPPER}][{text.RUSSIAN_LOWER}]++(?!\\p{{L}})"
_RUN_PATTERN = rf"(?<!\p{{L}})(?:[{text.RUSSIAN_UPPER}]\.\h*+){{0,2}}{_TITLE_CASE_WORD_PATTERN}(?:\h++{_TITLE_CASE_WORD_PATTERN})*+"

# A stem pair is a person if its count, plus this bonus per stem listed in the lexicon in that role, meets the minimum.
LEXICON_EVIDENCE = 1
MIN_EVIDENCE = 3

MENTION_FORMS = ("full", "inflected", "initial", "surname", "given")

_RUN_KEYS = ("article_id", "run_no")


def _stem(word: Column | str) -> Column:
    without_ending = F.regexp_replace(
        text.normalized(word), f"(?<=..)(?:{_ENDING_PATTERN}){{1,4}}$", ""
    )
    return F.regexp_replace(without_ending, _FLEETING_VOWEL_PATTERN, "")


def _extract_capitalized_words(articles: DataFrame) -> DataFrame:
    """Return each title-case word with its position, ``stem``, ``initial`` and the candidate full name it starts.

    The candidate has a ``spelling``, a ``surname`` (its last word), a ``patronymic`` stem, and a ``pair`` of
    given-name and surname stems.
    """
    runs = F.posexplode(F.regexp_extract_all("content", F.lit(_RUN_PATTERN), 0)).alias(
        "run_no", "run"
    )
    initial = F.when(
        F.col("run").contains("."), text.normalized(F.left("run", F.lit(1)))
    )
    trigrams = F.expr(
        "arrays_zip(words, slice(words, 2, size(words)), slice(words, 3, size(words)))"
    )
    has_patronymic = F.col("next_stem").rlike(_PATRONYMIC_PATTERN) & F.isnotnull(
        "third"
    )
    return (
        articles.select("article_id", runs)
        .select(
            *_RUN_KEYS,
            initial.alias("initial"),
            F.regexp_extract_all("run", F.lit(_TITLE_CASE_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
        .select(
            *_RUN_KEYS,
            "initial",
            F.posexplode(
                trigrams.cast("array<struct<word string, second string, third string>>")
            ),
        )
        .selectExpr(
            *_RUN_KEYS, "pos AS place", "IF(pos = 0, initial, NULL) AS initial", "col.*"
        )
        .withColumns({"stem": _stem("word"), "next_stem": _stem("second")})
        .withColumns(
            {
                "patronymic": F.when(has_patronymic, F.col("next_stem")),
                "surname": F.when(has_patronymic, F.col("third")).otherwise(
                    F.col("second")
                ),
                "spelling": F.concat_ws(
                    " ", "word", "second", F.when(has_patronymic, F.col("third"))
                ),
            }
        )
        .withColumn("pair", F.concat("stem", F.lit(" "), _stem("surname")))
        .drop("second", "third")
    )


def _find_common_words(articles: DataFrame) -> DataFrame:
    """Return, lowercased, the words more often lowercase than capitalized. Their capitals only mark sentence starts."""
    signed_count = F.when(text.is_capitalized("token"), -F.col("count")).otherwise(
        F.col("count")
    )
    words = clean_token_counts(
        count_raw_tokens(articles), text.NAME_CHARACTERS
    ).groupBy(F.lower("token").alias("ordinary"))
    return (
        words.agg(F.sum(signed_count).alias("lead"))
        .filter("lead > 0")
        .select("ordinary")
    )


def _select_name_spellings(
    words: DataFrame, common_words: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return each ``spelling`` and its ``count`` for stem pairs that are names. Grammar bounds the spellings per pair.

    A spelling with a stop word or common word adds no evidence, but is included if other spellings confirm its pair.
    """
    candidates = words.filter(
        F.isnotnull("pair") & ~F.col("stem").rlike(_PATRONYMIC_PATTERN)
    )
    spellings = candidates.groupBy(
        "pair", "patronymic", "spelling", "word", "surname"
    ).count()
    evidence = remove_stop_words(spellings, lexicon, "word", "surname")
    for column in ("word", "surname"):
        evidence = evidence.join(
            common_words, F.lower(column) == F.col("ordinary"), "left_anti"
        )
    pairs = evidence.groupBy("pair").agg(F.sum("count").alias("evidence"))
    for i, kind in enumerate(("given", "surname")):
        lexicon_stems = (
            lexicon.filter(F.col("kind") == kind)
            .select(_stem("word").alias(kind))
            .distinct()
        )
        pairs = pairs.join(
            lexicon_stems, F.split("pair", " ")[i] == F.col(kind), "left"
        )
    num_lexicon_matches = F.expr("int(given IS NOT NULL) + int(surname IS NOT NULL)")
    confirmed_pairs = pairs.filter(
        F.col("evidence") + LEXICON_EVIDENCE * num_lexicon_matches >= MIN_EVIDENCE
    )
    return spellings.join(confirmed_pairs, "pair", "left_semi")


def _resolve_people(spellings: DataFrame, articles: DataFrame) -> DataFrame:
    """Map each ``spelling`` to a ``person``, using that person's most frequent spelling as the canonical name.

    «Александра Иванова» is either a feminine name or the genitive of a masculine one. When the masculine name also
    occurs, the form is treated as a separate person if an unambiguously feminine form occurs, if it is an article
    title, or if it is frequent and the masculine name never appears inflected.
    """
    titles = articles.selectExpr("title AS spelling", "true AS is_title").distinct()
    inflection = F.coalesce(
        *(
            F.when(F.col("spelling").rlike(pattern), name)
            for name, pattern in _INFLECTION_PATTERNS.items()
        )
    )

    def count_where(condition: str) -> Column:
        return F.sum(F.expr(f"IF({condition}, count, 0)")).over(
            Window.partitionBy("pair")
        )

    has_feminine = (
        count_where("shape = 'feminine' OR shape = 'feminine or genitive' AND is_title")
        > 0
    ) | (
        (count_where("shape = 'feminine or genitive'") >= MIN_EVIDENCE)
        & (count_where("shape = 'masculine inflected'") == 0)
    )
    is_namesake = (
        (count_where("shape = 'masculine'") > 0)
        & has_feminine
        & F.col("shape").startswith("feminine")
    )
    canonical_name = F.first("spelling").over(
        Window.partitionBy("pair", "is_namesake").orderBy(F.desc("count"), "spelling")
    )
    return (
        spellings.join(titles, "spelling", "left")
        .withColumn("shape", inflection)
        .withColumn("is_namesake", is_namesake.eqNullSafe(True))
        .select("spelling", "pair", "patronymic", canonical_name.alias("person"))
    )


def _mentions(words: DataFrame, people: DataFrame) -> DataFrame:
    """Return the words that start a mention, with ``person`` set for full names. On overlap, the leftmost wins."""
    labeled = words.join(people.select("spelling", "person"), "spelling", "left")
    length_expr = "IF(person IS NULL, 1, IF(patronymic IS NULL, 2, 3))"
    fields = F.struct(
        "place",
        F.expr(f"place + {length_expr} AS stop"),
        *labeled.drop(*_RUN_KEYS, "place").columns,
    )
    # Scan each run from left to right, accumulating the start positions of its mentions.
    starts_expr = "aggregate(run, array(0), (at, one) -> IF(one.place = at[0], array_prepend(at, one.stop), at))"
    runs = labeled.groupBy(*_RUN_KEYS).agg(
        F.sort_array(F.collect_list(fields)).alias("run")
    )
    return runs.selectExpr(
        "article_id",
        f"inline(array_compact(transform({starts_expr}, at -> get(run, at))))",
    )


def _with_aliases(people: DataFrame) -> DataFrame:
    """Explode each row into one row per short form of the person's name, adding ``alias`` and ``form``."""
    given = F.substring_index("pair", " ", 1)
    surname = F.substring_index("pair", " ", -1)
    aliases = [
        (given, "given"),
        (F.concat(given, F.lit(" "), "patronymic"), "given"),
        (surname, "surname"),
        (F.concat_ws(".", F.substring("pair", 1, 1), surname), "initial"),
    ]
    alias_structs = F.array(
        *(
            F.struct(alias.alias("alias"), F.lit(form).alias("form"))
            for alias, form in aliases
        )
    )
    return people.select("*", F.inline(alias_structs)).filter("alias IS NOT NULL")


def resolve_mentions(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return total ``mentions``, counts by form such as ``surname_mentions``, and ``num_articles`` per ``person``.

    The row with a null ``person`` counts ambiguous mentions that match several people.
    """
    words = materialize(_extract_capitalized_words(articles))
    people = materialize(
        _resolve_people(
            _select_name_spellings(words, _find_common_words(articles), lexicon),
            articles,
        )
    )
    mentions = materialize(_mentions(words, people))
    full_mentions = mentions.filter("person IS NOT NULL")

    patronymic = F.when(
        F.col("next_stem").rlike(_PATRONYMIC_PATTERN), F.col("next_stem")
    )
    alias = F.concat_ws(" ", F.concat_ws(".", "initial", "stem"), patronymic)
    partial_mentions = (
        mentions.filter("person IS NULL")
        .groupBy("article_id", alias.alias("alias"))
        .count()
    )

    candidate = F.struct("person", "form")
    article_candidates = (
        _with_aliases(full_mentions)
        .groupBy("article_id", "alias", candidate.alias("local"))
        .count()
    )
    article_lookup = get_latest_records(
        article_candidates, ["article_id", "alias"], F.struct("count", "local")
    ).drop("count")
    unique_match_expr = "struct(IF(min(person) = max(person), min(person), NULL) AS person, max(form) AS form)"
    corpus_lookup = (
        _with_aliases(people)
        .groupBy("alias")
        .agg(F.expr(unique_match_expr).alias("general"))
    )
    resolved = join_summary(
        partial_mentions.join(article_lookup, ["article_id", "alias"], "left"),
        corpus_lookup,
        "alias",
    ).select("article_id", F.inline(F.array(F.coalesce("local", "general"))), "count")

    form_expr = "IF(spelling = person, 'full', 'inflected') AS form"
    all_mentions = resolved.unionByName(
        full_mentions.selectExpr("article_id", "person", form_expr, "1L AS count")
    )
    return all_mentions.groupBy("person").agg(
        F.sum("count").alias("mentions"),
        *(
            F.expr(f"sum(IF(form = '{form}', count, 0))").alias(f"{form}_mentions")
            for form in MENTION_FORMS
        ),
        F.count_distinct("article_id").alias("num_articles"),
    )
