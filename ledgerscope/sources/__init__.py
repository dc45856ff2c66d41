"""Sources and sinks: declared-schema reads, table publishing, JSON payloads."""

from ledgerscope.sources.payloads import records_json, split_json
from ledgerscope.sources.schemas import WAREHOUSE_SCHEMAS
from ledgerscope.sources.tables import (
    materialize,
    publish_and_read,
)
from ledgerscope.sources.warehouse import (
    SchemaMismatch,
    Warehouse,
    load_table,
    load_warehouse,
    read_table,
    scan_source,
    stream_table,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "WAREHOUSE_SCHEMAS",
    "Warehouse",
    "load_table",
    "load_warehouse",
    "materialize",
    "publish_and_read",
    "read_table",
    "records_json",
    "scan_source",
    "split_json",
    "stream_table",
    "table_path",
]
