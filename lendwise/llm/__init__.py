"""Operators for preparing language-model training text: counting, de-duplicating, filtering, mixing, archiving."""
