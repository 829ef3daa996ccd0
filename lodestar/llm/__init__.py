"""Preparation of language-model training data: filters, deduplication, scoring, token output and packing."""
