"""Sources: stored tables, description files and upload objects."""

from restlake.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
