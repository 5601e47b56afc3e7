"""Readers and writers at the edges of the jobs."""

from tern.sources.readers import (
    read_code_lists,
    read_csv_inferred,
    read_csv_typed,
    read_csv_untyped,
    read_delimited,
    read_json,
    read_json_glob,
    read_parquet_tree,
    read_table,
    read_text_lines,
)
from tern.sources.sinks import read_clustered, write_bucketed, write_clustered, write_csv_new, write_parquet

__all__ = [
    "read_code_lists",
    "read_csv_inferred",
    "read_csv_typed",
    "read_csv_untyped",
    "read_delimited",
    "read_json",
    "read_json_glob",
    "read_parquet_tree",
    "read_table",
    "read_text_lines",
    "read_clustered",
    "write_bucketed",
    "write_clustered",
    "write_csv_new",
    "write_parquet",
]
