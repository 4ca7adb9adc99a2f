"""LLM training data preparation: filtering, deduplication, mixing, formatting and packing.

Nothing else in the library depends on this package. Its operators take and return DataFrames; ``queries`` applies
each of them to a directory of tables.
"""
