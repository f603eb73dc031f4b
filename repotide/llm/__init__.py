"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Nothing else in the library imports this package.
"""
