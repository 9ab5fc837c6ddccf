"""Sources (stored tables, CSV event files, the raw feed) and sinks."""

from clicklake.sources.sinks import (
    SchemaMismatchError,
    TableExistsError,
    append_checked,
    check_append_schema,
    conform_to,
    create_table_as,
    ensure_schema,
    overwrite_path,
    overwrite_table,
)
from clicklake.sources.tables import (
    read_events,
    read_table,
    table_path,
)

__all__ = [
    "SchemaMismatchError",
    "TableExistsError",
    "append_checked",
    "check_append_schema",
    "conform_to",
    "create_table_as",
    "ensure_schema",
    "overwrite_path",
    "overwrite_table",
    "read_events",
    "read_table",
    "table_path",
]
