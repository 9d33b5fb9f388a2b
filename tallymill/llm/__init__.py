"""Text preparation for language-model training: filtering, deduplication, mixing, formatting, encoding and search.

Document operators take a DataFrame with a ``text`` column and, if they compare documents, an integer ``doc_id``.
They return each input row exactly once, with the result columns appended to its original columns. A result column
replaces an input column of the same name; no other name collisions are possible. Texts are never truncated, and
empty input produces an empty result.
"""
