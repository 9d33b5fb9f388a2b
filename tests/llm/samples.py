"""Small test inputs. All text in this module is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "sen", "ya", "no"],
    "bb": ["sch", "ein", "ung", "ber", "lich", "ö", "zu"],
    "cc": ["ли", "ство", "на", "про", "ский", "да", "же"],
}

EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r", "one", "Two words", "12 345 !?"]
EDGE_CASE_TEXTS += ["no\xa0break\u2003space", "\x00 😀 İΣ e\u0301"]

# Names that collide with the operators' intermediate or output columns, plus some that need special handling.
CONFLICTING_COLUMNS = "row doc variant result start stops copies first size score words count Kept ids a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words in one of three synthetic languages."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: list[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and ``extra_columns``, plus all ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_columns]))
    return with_conflicting_columns(spark.createDataFrame(rows, schema))
