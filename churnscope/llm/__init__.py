"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame in, DataFrame out, and a query function
``(spark, data_dir) -> DataFrame`` that applies it to a whole table with production parameters.
"""
