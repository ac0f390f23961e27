"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames. ``jobs`` has
the complete jobs that read a folder of tables and apply one operator to it.
"""
