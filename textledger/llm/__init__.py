"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own general interface; ``queries``
binds them to the corpus tables. Nothing outside this subpackage imports it.
"""
