"""Data sources and sinks: table definitions, file storage, topics and the catalog."""

from cartlake.sources.folder import TableFolder
from cartlake.sources.table import Table
from cartlake.sources.warehouse import Warehouse

__all__ = ["Table", "TableFolder", "Warehouse"]
