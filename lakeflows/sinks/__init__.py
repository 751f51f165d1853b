"""Writers for job outputs: Parquet datasets, CSV and text files, search-index bulk files."""

from lakeflows.sinks.files import (
    write_csv,
    write_parquet,
    write_partitions_replacing,
    write_tuple_lines,
)
from lakeflows.sinks.search_index import bulk_lines, write_bulk_files, write_to_index
from lakeflows.sinks.versions import merge_stored, read_stored

__all__ = [
    "write_csv",
    "write_parquet",
    "write_partitions_replacing",
    "write_tuple_lines",
    "bulk_lines",
    "write_bulk_files",
    "write_to_index",
    "merge_stored",
    "read_stored",
]
