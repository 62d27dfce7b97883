"""Runnable jobs over a folder of input tables.

Each job takes ``(spark, inputs)``, where ``inputs`` is a folder holding one
Parquet dataset per input table, and returns a DataFrame.
"""
