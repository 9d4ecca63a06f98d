"""Preparing text corpora for model training: deduplication, language, quality, mixing, packing."""
