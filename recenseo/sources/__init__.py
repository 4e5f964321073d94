"""Sources and sinks: raw CSV extracts, staging and model tables, CSV exports."""

from recenseo.sources.csv import export_csv, pick_separator, read_exported_csv, read_raw_csv
from recenseo.sources.tables import (
    MissingInputs,
    bind_columns,
    load_raw_sources,
    load_table,
    read_raw,
    source_paths,
    stage,
    table_violations,
)
from recenseo.sources.workspace import checkpoint_dir, output_path, output_root, stored

__all__ = [
    "MissingInputs",
    "bind_columns",
    "checkpoint_dir",
    "export_csv",
    "load_raw_sources",
    "load_table",
    "output_path",
    "output_root",
    "pick_separator",
    "read_exported_csv",
    "read_raw",
    "read_raw_csv",
    "source_paths",
    "stage",
    "stored",
    "table_violations",
]
