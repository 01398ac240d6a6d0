"""Preparation of training text for language models: extraction, filtering, deduplication and packing.

Nothing else in the library imports this package.
"""
