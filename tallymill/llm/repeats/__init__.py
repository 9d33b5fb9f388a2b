"""Corpus-wide passage deduplication: byte-level in ``suffix_dedup`` and word-level in ``substring_dedup``."""
