"""Preparing text corpora for language-model training: dedup, mixing, sharding, filters, tokens."""
