"""Operators that turn raw documents into training data for language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to a store's tables.  Texts are handled whole, and a
word is a run of characters other than the ASCII white space ``\\x20 \\x09-\\x0D``.
"""
