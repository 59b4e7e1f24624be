"""Reading the raw travel tables and publishing results."""

from wayfarer.sources.files import ExportStatus, export_tables, read_csv, without_vectors, write_csv
from wayfarer.sources.tables import (
    RAW_SCHEMAS,
    TABLE_NAMES,
    TableLoadError,
    TravelTables,
    conform,
    load_raw_tables,
    read_table,
    row_counts,
    table_path,
)

__all__ = [
    "ExportStatus", "RAW_SCHEMAS", "TABLE_NAMES", "TableLoadError", "TravelTables", "conform", "export_tables",
    "load_raw_tables", "read_csv", "read_table", "row_counts", "table_path", "without_vectors",
    "write_csv",
]
