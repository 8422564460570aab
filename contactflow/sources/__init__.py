"""Sources and sinks: declared-schema tables, JDBC, text tables, snapshots, stored queries."""

from contactflow.sources.tables import MissingInputError, Tables, load_tables, read_table

__all__ = ["MissingInputError", "Tables", "load_tables", "read_table"]
