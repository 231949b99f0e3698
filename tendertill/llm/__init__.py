"""Operators that turn a large corpus of documents into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, operators
treat null text as empty, treat duplicate rows as separate documents, pass extra columns through
unchanged, and overwrite any input column that has the same name as an output column.

Nothing else in the library depends on this package.
"""
