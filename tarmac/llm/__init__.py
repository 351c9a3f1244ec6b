"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of ``documents`` (doc_id, text,
source ...), ``pages`` or ``benchmark`` rows, and one job function of
``(spark, tables_folder)`` that applies it to whole tables.  Nothing else in
the library imports this package.
"""
