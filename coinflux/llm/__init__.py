"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator with a general interface (DataFrames or Columns in, real
results out); ``queries`` applies them to a folder of tables.
"""
