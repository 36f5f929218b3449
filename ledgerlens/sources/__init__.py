"""Table schemas, the warehouse reader and the sinks."""

from ledgerlens.sources.schemas import TABLE_SCHEMAS
from ledgerlens.sources.sinks import (
    export_report,
    publish_table,
    read_export,
    refresh_datasets,
    write_table,
)
from ledgerlens.sources.warehouse import Warehouse, output_path, run_folder, scan_table, storage_root

__all__ = [
    "TABLE_SCHEMAS",
    "Warehouse",
    "export_report",
    "output_path",
    "publish_table",
    "read_export",
    "refresh_datasets",
    "run_folder",
    "scan_table",
    "storage_root",
    "write_table",
]
