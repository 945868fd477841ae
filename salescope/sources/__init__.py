"""Raw input schemas, readers and table sinks."""

from salescope.sources.sinks import (
    point_name,
    publish_names,
    publish_table,
    publish_view,
    shared_dir,
    table_location,
    warehouse,
)
from salescope.sources.tables import (
    RAW_SCHEMAS,
    RAW_TABLES,
    check_schema,
    read_csv_source,
    read_parquet_source,
    read_raw,
    table_path,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "check_schema",
    "point_name",
    "publish_names",
    "publish_table",
    "publish_view",
    "read_csv_source",
    "read_parquet_source",
    "read_raw",
    "shared_dir",
    "table_location",
    "table_path",
    "warehouse",
]
