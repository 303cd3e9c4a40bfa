"""Table readers with declared schemas, and the writers that save results."""

from backcast.sources.tables import (
    read_panel,
    read_scores,
    read_sheets,
    table_path,
)

__all__ = ["read_panel", "read_scores", "read_sheets", "table_path"]
