"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies
them to the tables of a folder.  A document table has a ``doc_id`` and a
``text`` column; further columns are carried along untouched.
"""
