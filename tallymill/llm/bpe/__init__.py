"""Byte-pair ``encoding`` with a memory-mapped ``transducer`` for frequent words and the ``vocabulary`` as fallback."""
