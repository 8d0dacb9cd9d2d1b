"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator with its own interface and, at its end, the query
that applies it to a data folder's whole tables. Nothing else in the library
imports this package.
"""
