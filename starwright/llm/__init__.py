"""Operators for preparing language-model training data, and the jobs that apply them.

Nothing outside this package imports it.  Each module holds one operator over
DataFrames; `jobs` applies them to a folder of tables.
"""
