"""Structured Streaming jobs over folders of arriving files.

Every job reads new files as they land (``maxFilesPerTrigger`` bounds a
micro-batch to a number of files), keeps its progress in a checkpoint folder
so a restart neither skips nor repeats a file, and writes results in a way
that makes replaying a micro-batch harmless: per-batch outputs overwrite their
own ``batch_id`` partition, and running totals are kept in Spark's state store.
"""
