"""lakeflows: Spark-native jobs for a small media and mobility data lake.

The raw layer of the lake holds text files as line tables (``path``, ``line_no``,
``value``) plus a typed rating log.  The jobs in this package parse those lines
into typed tables, merge them into keyed tables, and answer the questions the
lake is used for: genre and review counts for a movie catalogue, top projects and
pages of wiki page-count dumps, bike trip distances and station activity, quiz
game answer statistics, word counts in batch and streaming, search-index exports
and a boosted-tree classifier.

Every job is a plain function from DataFrames to a DataFrame built on Spark SQL,
Structured Streaming or MLlib, so Catalyst plans the whole pipeline.  Modules:

``functions``  column expressions shared by the jobs (splitting, trimming, number
               validation, title cleaning, dates, distance)
``sources``    readers for line tables, text, CSV, JSON and LIBSVM inputs
``operators``  the batch jobs, one module per data domain
``sinks``      writers for Parquet, CSV, text and search-index bulk files
``streaming``  Structured Streaming jobs
``plans``      end-to-end queries over a folder of tables, ``f(spark, tables_dir)``
"""

__version__ = "0.1.0"
