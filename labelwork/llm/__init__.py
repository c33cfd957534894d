"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator on a caller's DataFrame and, beside it, the
job that applies it to a folder of Parquet tables. :mod:`corpus_pipeline`
chains five of them.
"""
