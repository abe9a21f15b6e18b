"""Sources: CSV folders with drifting headers, and Parquet tables by name."""

from tablelens.sources.csv_folder import (
    Headers,
    dedupe_names,
    list_sources,
    load_csv_folder,
    read_csv,
    read_csv_as_text,
    read_headers,
    source_paths,
    type_text_table,
)
from tablelens.sources.tables import read_table

__all__ = [
    "Headers",
    "dedupe_names",
    "list_sources",
    "load_csv_folder",
    "read_csv",
    "read_csv_as_text",
    "read_headers",
    "read_table",
    "source_paths",
    "type_text_table",
]
