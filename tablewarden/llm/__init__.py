"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with a general interface, and a job of
``(spark, root)`` that applies it to a whole table of the folder ``root``.
"""
