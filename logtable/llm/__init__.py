"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, and a
job ``f(spark, data_dir)`` that applies it to a stored table. Nothing else in
the library depends on this package.
"""
