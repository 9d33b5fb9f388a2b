"""Tokenization of Russian and Latin text.

Unwanted characters are removed rather than treated as delimiters: ``кто-то`` becomes the single token ``ктото``.
Only ASCII whitespace separates tokens. The patterns avoid ``\\b``, whose treatment of Cyrillic letters
differs between Java versions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import as_column

# Alphabet ranges for use inside regex character classes.
RUSSIAN_LOWER = "а-яё"
RUSSIAN_UPPER = "А-ЯЁ"
LATIN = "A-Za-z"

# Characters allowed in each token type in addition to Russian letters.
WORD_CHARACTERS = LATIN
ABBREVIATION_CHARACTERS = "."
NAME_CHARACTERS = ""

MIN_WORD_LETTERS = 2


def clean_text(text: Column | str, extra_chars: str) -> Column:
    """Remove everything from ``text`` except Russian letters, whitespace and the character class ``extra_chars``."""
    # Equivalent to one negated class, but about twice as fast because most characters only need the first range check.
    return F.regexp_replace(text, rf"[^А-я](?<![\sёЁ{extra_chars}])", "")


def split_tokens(text: Column | str) -> Column:
    """Split ``text`` on whitespace into an array of non-empty tokens."""
    return F.array_remove(F.split(text, r"\s"), "")


def tokens(text: Column | str, extra_chars: str) -> Column:
    """Tokenize ``text`` into an array, keeping only Russian letters and the character class ``extra_chars``."""
    return split_tokens(clean_text(text, extra_chars))


def normalize_yo(text: Column | str) -> Column:
    """Replace every ё with е in already lowercased ``text``."""
    return F.replace(text, F.lit("ё"), F.lit("е"))


def normalized(text: Column | str) -> Column:
    """Normalize a word or text by lowercasing it and replacing ё with е."""
    return normalize_yo(F.lower(text))


def is_word(token: Column | str) -> Column:
    """Check whether an alphabetic token meets the minimum word length."""
    return F.length(token) >= MIN_WORD_LETTERS


def is_russian(word: Column | str) -> Column:
    """Check whether a word is entirely Russian. Assumes it contains only Russian and Latin letters."""
    return as_column(word).rlike("^[Ё-ё]+$")


def is_latin(word: Column | str) -> Column:
    """Check whether a word contains only Latin letters."""
    return as_column(word).rlike(f"^[{LATIN}]+$")


def script(word: Column | str) -> Column:
    """Classify a word's script as ``russian``, ``latin`` or ``mixed``."""
    return (
        F.when(is_russian(word), "russian")
        .when(is_latin(word), "latin")
        .otherwise("mixed")
    )


def is_capitalized(word: Column | str) -> Column:
    """Check whether a word starts with an uppercase Russian or Latin letter."""
    return as_column(word).rlike(f"^[{RUSSIAN_UPPER}A-Z]")


def title_case_pattern(min_letters: int) -> str:
    """Build a regex that matches a title-case Russian word of ``min_letters`` to 21 letters."""
    return f"[{RUSSIAN_UPPER}][{RUSSIAN_LOWER}]{{{min_letters - 1},20}}"


def is_name_part(token: Column | str) -> Column:
    """Check whether a token could be part of a two-word name."""
    return as_column(token).rlike(f"^{title_case_pattern(2)}$")


def is_standalone_name(token: Column | str) -> Column:
    """Check whether a token could be a standalone name, which requires at least three letters."""
    return as_column(token).rlike(f"^{title_case_pattern(3)}$")
