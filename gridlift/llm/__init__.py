"""Prepare text corpora for training language models: extract, filter, deduplicate, mix, shard and encode.

Operators take DataFrames with the columns listed in their docstrings; ``jobs`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
