"""Predefined queries over a directory of study tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files take
an optional ``out_dir``, which defaults to a new directory in the session's shared scratch space.
The ``*_sql`` modules provide reference implementations in plain SQL; the tests check that both
versions return the same results.
"""
