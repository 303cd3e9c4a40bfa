"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface, and one job of
``(spark, folder)`` that applies it to a whole table.
"""
