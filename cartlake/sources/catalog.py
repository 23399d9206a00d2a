"""Register warehouse tables in the Spark catalog so they can be queried by name."""

from pyspark.sql import DataFrame

from cartlake.sources.table import Table
from cartlake.sources.warehouse import Warehouse


class Database:
    """A catalog database of external tables. The warehouse files remain the source of truth.

    The default name is derived from the warehouse location to avoid collisions between warehouses.
    """

    def __init__(self, warehouse: Warehouse, name: str | None = None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name or f"cartlake_{warehouse.short_id}"

    def create(self) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION :root",
            {"root": self.warehouse.root},
        )

    def create_table(self, table: Table) -> None:
        """Create the table if it does not exist, preserving any existing data.

        Tables are external, so dropping a table or partition does not delete its files.
        """
        location = self.warehouse.location(table)
        options = f"compression '{table.compression}'"
        if table.partition_by:
            layout = (
                f"OPTIONS ({options}) PARTITIONED BY ({', '.join(table.partition_by)})"
            )
        else:
            # Streaming jobs write to subdirectories by day and batch.
            layout = f"OPTIONS ({options}, recursiveFileLookup 'true')"
        self.warehouse.files.make_folder(location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(table)} ({table.schema.toDDL()}) "
            f"USING {self.warehouse.file_format} {layout} LOCATION :location",
            {"location": location},
        )

    def refresh(self, table: Table) -> None:
        """Sync catalog metadata with the table's current files and partitions."""
        if table.partition_by:
            self.spark.sql(
                f"MSCK REPAIR TABLE {self.table_name(table)} SYNC PARTITIONS"
            )
        self.spark.catalog.refreshTable(self.table_name(table))

    def has(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.table_name(table))

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.table_name(table))

    def table_name(self, table: Table | str) -> str:
        """Return the qualified table name, quoted for SQL."""
        name = table if isinstance(table, str) else table.catalog_name or table.name
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
