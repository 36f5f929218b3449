"""Operators that turn raw text into training data: clean, deduplicate, mix, tokenise, shard, search.

Each module holds one operator with its own interface over DataFrames.
``jobs`` applies them to the ``documents``, ``labels`` and ``embeddings``
tables of a data folder.
"""
