"""Preparation of text for language-model training: filters, deduplication, extraction, packing.

Every operator takes and returns DataFrames. `jobs` applies each one to a folder of tables.
"""
