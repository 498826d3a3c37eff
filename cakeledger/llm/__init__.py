"""Operators for preparing text corpora: de-duplication, filters, extraction, packing.

Every operator takes and returns DataFrames and runs inside Spark's partitions; the
modules share the vectorised word hashing of ``words``.
"""
