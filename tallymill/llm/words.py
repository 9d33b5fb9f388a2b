"""The one meaning of a word in this package: a maximal run of anything but ASCII white space."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.llm.batches import filter_lists

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column) -> Column:
    """The array of the words of ``text``."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each of the non-null ``texts``, inside a task."""
    parts = pc.ascii_split_whitespace(texts)
    return filter_lists(parts, pc.binary_length(parts.values).to_numpy() > 0)
