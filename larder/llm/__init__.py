"""Preparation of text corpora for language models: filtering, deduplication, encoding and search."""
