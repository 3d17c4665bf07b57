"""Operators that prepare training text and vectors: filtering, de-duplication, search, scoring and mixing."""
