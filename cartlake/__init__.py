"""A bronze, silver and gold e-commerce warehouse, built and maintained with Spark."""

from cartlake.session import build_session
from cartlake.sources import Table, TableFolder, Warehouse

__all__ = ["Table", "TableFolder", "Warehouse", "build_session"]
