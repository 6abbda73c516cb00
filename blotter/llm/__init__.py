"""Operators that turn a raw text corpus into training data for language models.

No other part of ``blotter`` imports this subpackage. Operators take documents with a BIGINT
``doc_id`` column and a ``text`` column. Operators that add columns preserve the input columns,
overwriting any whose name matches an output column.
"""
