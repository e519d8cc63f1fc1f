"""Corpus preparation for language-model training: one module per operator.

Every operator takes a DataFrame and column names and returns a DataFrame; each
module also has a ``*_job(spark, root)`` that applies it to a stored table.
"""
