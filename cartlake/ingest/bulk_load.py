"""Exactly-once bulk loading of JSON and CSV file batches into bronze."""

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.ingest.feeds import FEEDS, land_rows
from cartlake.sources import Table, Warehouse
from cartlake.sources.steps import StepLog
from cartlake.sources.table import BATCH_ID, COMPACTED_BATCH

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"

# Format options for file batches. They distinguish null from the empty string and preserve quotes,
# newlines, leading and trailing whitespace, and microseconds. JSON Lines files are splittable but
# multiline CSV files are not, so CSV batches should consist of many files.
# In CSV the string \N is reserved for null.
FILE_OPTIONS = {
    "json": {"timestampFormat": _TIME_FORMAT},
    "csv": {
        "timestampFormat": _TIME_FORMAT,
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

LOAD_LOG = Table(
    "bulk_load_log",
    "monitoring",
    "table_name string, load_id string, source_folder string, row_count bigint, batch bigint",
    stamp="loaded_at",
    partition_by=("table_name", "load_id"),
)


@dataclass(frozen=True)
class FileBatch:
    """A folder of files that were delivered together, in one of the formats of ``FILE_OPTIONS``."""

    load_id: str
    folder: str
    file_format: str = "json"


class BulkLoader:
    """Loads files into a bronze table alongside its streamed rows, one batch per ``FileBatch``."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse, self._table = warehouse, table
        landing_tables = (feed.landing_table for feed in FEEDS if feed.table is table)
        self._target = next(landing_tables, replace(table, partition_by=(BATCH_ID,)))
        self._loads = StepLog(warehouse, f"{table.name}_deliveries")

    def load(self, file_batch: FileBatch) -> bool:
        """Append a file batch and log the load. Return False if its load id was already loaded.

        A row that does not match the schema fails the load. Loads are idempotent, so a failed or
        interrupted load can be retried without duplicating rows.
        """
        warehouse = self._warehouse
        load_id = file_batch.load_id
        table_name = self._table.name
        if self._loads.is_done(load_id):
            return False
        reader = warehouse.spark.read.schema(self._table.schema).format(
            file_batch.file_format
        )
        reader = reader.options(mode="FAILFAST", **FILE_OPTIONS[file_batch.file_format])
        batch_id = _get_batch_id(load_id)
        if warehouse.is_appended(self._target, batch_id):
            # An interrupted attempt already wrote the rows, and they may have been compacted since.
            loaded_rows = warehouse.read_or_empty(self._target).filter(
                F.col(BATCH_ID) == batch_id
            )
        else:
            land_rows(
                warehouse,
                self._target,
                lambda: reader.load(file_batch.folder),
                batch_id,
            )
            loaded_rows = warehouse.read_new_batch(self._target, batch_id)
        log_entry = loaded_rows.agg(
            F.lit(file_batch.folder).alias("source_folder"),
            F.count("*").alias("row_count"),
            F.lit(batch_id).alias("batch"),
        )
        warehouse.replace_partitions(
            LOAD_LOG, log_entry, table_name=table_name, load_id=load_id
        )
        self._loads.mark_done(load_id)
        return True

    def read(self) -> DataFrame:
        """Return the table's bulk-loaded rows with their ``load_id``."""
        loads = self._warehouse.contents(LOAD_LOG).filter(
            F.col("table_name") == self._table.name
        )
        rows = self._warehouse.read_or_empty(self._target)
        loaded_rows = rows.join(loads, F.col(BATCH_ID) == F.col("batch"))
        return loaded_rows.select(*self._table.column_names, "load_id")


def _get_batch_id(load_id: str) -> int:
    """Hash the load id to a batch id below those of streams and other jobs, avoiding a counter."""
    return (
        COMPACTED_BATCH
        - 1
        - int.from_bytes(hashlib.sha256(load_id.encode()).digest()[:7])
    )
