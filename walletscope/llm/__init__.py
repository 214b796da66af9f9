"""Preparation of text corpora for language-model training.

Each module holds one operator as functions over DataFrames, and a job of
``(spark, table_root)`` that applies it to a whole input table.
"""
