"""Operators for preparing training text: tokenizing, cleaning, deduplication, packing and vector search."""
