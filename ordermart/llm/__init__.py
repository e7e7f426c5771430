"""Preparing text for language-model training: deduplication, filtering, extraction, formatting, tokens."""
