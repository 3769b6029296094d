"""Operators that prepare text collections for training language models.

Every module holds one operator with its own interface over DataFrames and
a job ``(spark, folder) -> DataFrame`` that applies it to a folder of tables.
"""
