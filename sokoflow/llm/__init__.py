"""Operators for preparing language-model training text: cleaning, deduplication, scoring, tokenising and packing."""
