"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame with at least `doc_id` and `text`, works on
whole texts of all rows and returns a DataFrame; `queries.py` applies each to
the `documents` table of a folder.
"""
