"""Operators that turn a raw text corpus into training data for language models.

Inputs are DataFrames of documents (``doc_id``, ``text``) or vectors (``vec_id``, ``embedding``).
Operators that add columns overwrite existing columns of the same name and pass all others through.
The ``jobs`` module runs each operator on a data directory.
"""
