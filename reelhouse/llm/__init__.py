"""Operators for preparing language-model training data: quality, tokens, duplicates, search, mixing."""
