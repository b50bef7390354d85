"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies the operators to
the tables of a data folder."""
