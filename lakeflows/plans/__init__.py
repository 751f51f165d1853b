"""End-to-end queries: each is ``f(spark, tables_dir) -> DataFrame``.

A query reads the lake's tables from ``tables_dir`` (one Parquet table per
name), composes the domain jobs from :mod:`lakeflows.operators`, writes any
outputs the job is responsible for under the session's shared folder, and
returns the result as a lazy DataFrame.
"""
