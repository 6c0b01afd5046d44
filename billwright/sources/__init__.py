"""Sources and sinks: landed tables, sheet folders, message bodies and versioned outputs."""

from billwright.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
