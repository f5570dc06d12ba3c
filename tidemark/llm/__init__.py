"""Operators that prepare text corpora for language-model training.

Each module holds one operator, which takes and returns DataFrames, and a job of
(spark, data folder) that applies it to a whole table.
"""
