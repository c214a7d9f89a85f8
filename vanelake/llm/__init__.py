"""Operators that prepare text corpora for training language models.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Both may contain nulls and
duplicates, and null text is treated as empty. Operators that add columns preserve all rows and
other columns, and overwrite any column with the same name as an output column.
"""
