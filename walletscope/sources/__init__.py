"""Input schemas, table loading and result sinks."""

from .schemas import SCHEMAS, REQUIRED_LEDGER_FIELDS
from .tables import Inputs, MissingColumnsError, conform, read_table, table_path
from .sinks import checkpoint_dir, expire_versions, published, save_and_reload, table_location, warehouse, write_table

__all__ = [
    "SCHEMAS",
    "REQUIRED_LEDGER_FIELDS",
    "Inputs",
    "MissingColumnsError",
    "conform",
    "read_table",
    "table_path",
    "checkpoint_dir",
    "published",
    "expire_versions",
    "save_and_reload",
    "table_location",
    "warehouse",
    "write_table",
]
