"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library depends on this subpackage.
"""
