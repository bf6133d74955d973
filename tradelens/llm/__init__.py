"""Preparing text corpora for language-model training.

Each module holds one operator that takes a table of documents and returns a
DataFrame. :mod:`tradelens.llm.queries` applies them to stored tables.
"""
