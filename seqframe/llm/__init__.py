"""Preparation of language-model training data: filters, de-duplication, search, tokens and packing."""
