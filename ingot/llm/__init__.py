"""Operators that transform ingested documents into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Each operator
reads only the columns it references, so additional columns may have any name. Nothing else in the
library depends on this package.
"""
