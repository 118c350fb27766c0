"""Corpus preprocessing for language-model training: extraction, filtering, deduplication, tokenization and packing.

Documents are rows with an integer `doc_id` and a `text`. Every operator processes the full text, treats
null text as an empty string, and returns an empty result for empty input.
"""
