"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator as plain functions from DataFrames to DataFrames;
``jobs`` applies them with production parameters to a folder of tables.
"""
