"""Operators for preparing training data: language, quality, duplicates, leaks, tokens.

Every module holds one operator. Text operators that run Python are Arrow column functions, so
only the text travels to Python and all other columns of a row, whatever their names, stay
where they are. Nothing outside this package imports it.
"""
