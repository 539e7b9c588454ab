"""Preparing text corpora for language-model training: dedup, filtering, mixing, tokens."""
