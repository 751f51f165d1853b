"""Batch jobs, one module per data domain.

Each function takes DataFrames and returns a DataFrame, so jobs compose with
``DataFrame.transform`` and Catalyst optimises the whole chain.
"""
