"""Language identification: a linear-chain ``crf`` labels each word, and ``identify`` aggregates per document."""
