"""LLM training data preparation: extraction, filtering, deduplication, search, packing and output.

Nothing else in the library depends on this package.
"""
