"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator on DataFrames and, below it, the job that applies
it to the tables of a folder. The rest of the library does not depend on them.
"""
