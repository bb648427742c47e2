"""Operators for preparing language-model training text: extraction, filtering, dedup, scoring, mixing."""
