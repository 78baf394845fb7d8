"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and a
job ``(spark, data_dir)`` that applies it to the whole ``documents`` table:
``doc_id, text, lang, source, n_chars``. Nothing else in the package uses
these modules.
"""
