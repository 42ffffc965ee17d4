"""Operators that prepare text corpora, web archives and vectors for model training.

Nothing else in the library imports this subpackage. Each module holds one
operator with its own general interface; ``queries`` applies the operators to
the tables of a corpus folder.
"""
