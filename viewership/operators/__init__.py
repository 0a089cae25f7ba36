"""DataFrame-to-DataFrame operators: counting, decoding, health, tables."""
