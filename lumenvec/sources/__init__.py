"""Sources and sinks: Parquet tables, JDBC tables and the versioned table store."""

from lumenvec.sources.store import TableStore
from lumenvec.sources.tables import SchemaMismatch, conform, read_table

__all__ = ["TableStore", "SchemaMismatch", "conform", "read_table"]
