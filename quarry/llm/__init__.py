"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents or pages, with its
parameters as keyword arguments, and one query function ``(spark, tables_dir)``
that applies the operator to the whole table of a folder.
"""
