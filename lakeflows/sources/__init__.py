"""Readers for the lake's inputs.

Raw files are kept as line tables: one row per line with ``path``, ``line_no``
(1-based within the file) and ``value``.  The readers here load those tables,
read plain text, CSV, JSON and LIBSVM files directly, and turn lines into typed
values with built-in parsers.
"""

from lakeflows.sources.lines import (
    LINE_COLUMNS,
    read_dump_files,
    read_line_table,
    read_table,
    read_text_files,
    read_text_lines,
    files_one_level_below,
)
from lakeflows.sources.csv_docs import (
    csv_documents,
    read_csv,
)
from lakeflows.sources.json_lines import parse_json_lines, infer_json_schema, read_json
from lakeflows.sources.libsvm import parse_libsvm_lines, read_libsvm
from lakeflows.sources.catalog import list_tables, register_views

__all__ = [
    "LINE_COLUMNS",
    "read_dump_files",
    "read_line_table",
    "read_table",
    "read_text_files",
    "read_text_lines",
    "files_one_level_below",
    "csv_documents",
    "read_csv",
    "parse_json_lines",
    "infer_json_schema",
    "read_json",
    "parse_libsvm_lines",
    "read_libsvm",
    "list_tables",
    "register_views",
]
