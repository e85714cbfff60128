"""Table sources: declared schemas, Parquet and CSV readers."""
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.tables import lower_names, read_table, table_path

__all__ = ["SCHEMAS", "lower_names", "read_table", "table_path"]
