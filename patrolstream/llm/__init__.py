"""Preparing text corpora for language-model training: scoring, deduplication, mixing, sharding and encoding."""
