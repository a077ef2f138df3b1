"""Generic DataFrame operators with no film-specific logic.

Each takes DataFrames and returns a DataFrame, so they chain with ``DataFrame.transform``.
"""
