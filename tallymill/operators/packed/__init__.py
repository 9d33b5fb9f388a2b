"""Transformations on chunks of packed integer files, as read by ``tallymill.sources.packed``."""
