"""Operators for preparing language-model training data: search, archives, filters, dedup, models, tokens."""
