"""Operators for preparing language-model training data at scale.

Each module holds one operator over plain DataFrames and, at its end, the query that
applies it to the tables of a data folder. Nothing else in the library imports this
subpackage.
"""
