"""Operators that prepare text and embeddings for training language models.

Each module holds one operator on DataFrames; :mod:`strata.llm.jobs` runs
them over the ``documents`` and ``embeddings`` tables of a folder.
"""
