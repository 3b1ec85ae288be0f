"""Operators that turn a corpus of documents into clean, packed training data.

Each module holds one operator on DataFrames; ``reports`` applies them to the tables of a
data folder.
"""
