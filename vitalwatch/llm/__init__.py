"""Operators that prepare text corpora for language-model training.

Each module holds one operator and a job ``job(spark, tables_folder)`` that applies it to a whole
table. Nothing outside this package imports it.
"""
