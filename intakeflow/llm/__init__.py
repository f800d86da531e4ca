"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and a job of ``(spark, folder)`` that applies
it to a folder of tables.  Texts are split into words at the ASCII white space characters only.
"""
