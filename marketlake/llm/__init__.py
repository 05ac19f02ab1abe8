"""Preparation of text corpora for language-model training: search, deduplication, filtering, mixing and output."""
