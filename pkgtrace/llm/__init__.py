"""Operators that prepare a text corpus for language-model training.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies them
to a table folder.  Nothing else in the library imports this package.
"""
