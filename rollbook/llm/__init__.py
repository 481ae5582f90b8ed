"""Operators that prepare text, conversations, pages and vectors for language-model training.

Every operator takes and returns DataFrames. Nothing else in the package imports this one.
"""
