"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames: sharding, mixing, exact and near
de-duplication, document fingerprints, HTML text extraction, WARC archives, quality
scoring, token counts and token encoding.  ``queries`` applies them to the tables
``documents`` and ``pages``.

Operators add their result columns to the rows they get.  An input column of the same
name is replaced, as with ``withColumn``; every other column is carried along.
"""
