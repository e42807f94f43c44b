"""Preparing text corpora for language-model training: search, filters, dedup, mixing, formats."""
