"""Table sources and sinks: declared schemas, loaders, CSV, versioned writes,
and feeds kept as tables of all versions."""

from tabstat.sources.deliveries import add_deliveries, known_before, known_periods, read_deliveries, version_periods
from tabstat.sources.frames import (
    from_columns,
    from_pandas,
    from_rdd,
    from_rows,
    read_csv,
    schema_report,
    schema_with_count,
    write_csv,
)
from tabstat.sources.snapshots import (
    latest_per_key,
    latest_version_path,
    read_latest,
    work_location,
    write_version,
)
from tabstat.sources.tables import SCHEMAS, load_table, table_path

__all__ = [
    "SCHEMAS",
    "add_deliveries",
    "from_columns",
    "from_pandas",
    "from_rdd",
    "from_rows",
    "known_before",
    "known_periods",
    "latest_per_key",
    "latest_version_path",
    "load_table",
    "read_csv",
    "read_deliveries",
    "read_latest",
    "schema_report",
    "schema_with_count",
    "table_path",
    "version_periods",
    "work_location",
    "write_csv",
    "write_version",
]
