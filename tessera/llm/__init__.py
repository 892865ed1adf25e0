"""Operators for preparing language-model training text: tokens, near duplicates, quality and mixing."""
