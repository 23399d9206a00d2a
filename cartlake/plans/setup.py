"""Create the warehouse tables and verify that they exist."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartlake.concurrency import map_concurrently
from cartlake.gold.business import GOLD_TABLES
from cartlake.ingest.feeds import FEEDS, load_history
from cartlake.session import SPARK_ERRORS
from cartlake.silver.aggregates import SILVER_TABLES
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.catalog import Database
from cartlake.sources.inputs import STREAMED_TABLES
from cartlake.sources.local_rows import create_local_df
from cartlake.star.dates import DIM_DATE

logger = logging.getLogger(__name__)

_STORED_TABLES = (*(feed.landing_table for feed in FEEDS), *SILVER_TABLES, *GOLD_TABLES)
# A table partitioned by a derived date has two catalog entries. The one under its own name exposes
# only the documented columns; NAME_by_day or NAME_by_month enables partition pruning in SQL.
PRUNABLE_TABLES = tuple(table for table in _STORED_TABLES if table.catalog_name)
CORE_TABLES = (
    *STREAMED_TABLES,
    *SILVER_TABLES,
    *(
        replace(t.without_layout(), stamp=t.stamp) if t.catalog_name else t
        for t in GOLD_TABLES
    ),
)
# Reports also need the date dimension. Setup does not create it, so verification flags its absence.
EXPECTED_TABLES = (*CORE_TABLES, DIM_DATE)

UNKNOWN_COUNT = -1


class TableState(NamedTuple):
    """Verification result for one table. The defaults describe a table that could not be read."""

    layer: str
    table_name: str
    table_exists: bool
    column_count: int | None = None
    row_count: int = UNKNOWN_COUNT
    status: str = "FAILED"


def create_warehouse(database: Database) -> None:
    """Create the database and the bronze, silver and gold tables if they do not already exist."""
    database.create()
    for table in (*CORE_TABLES, *PRUNABLE_TABLES):
        database.create_table(table)


def refresh_catalog(database: Database) -> None:
    """Sync the core tables' existing catalog entries with the files in storage."""
    existing_tables = filter(database.has, (*CORE_TABLES, *PRUNABLE_TABLES))
    map_concurrently(database.spark, database.refresh, existing_tables)


def verify_tables(
    database: Database, expected: Sequence[Table] = EXPECTED_TABLES
) -> DataFrame:
    """Return one row per expected table, reporting missing or unreadable tables without raising."""
    states = map_concurrently(
        database.spark, lambda table: _inspect_table(database, table), expected
    )
    expected_counts = Counter(state.layer for state in states)
    existing_counts = Counter(state.layer for state in states if state.table_exists)
    return create_local_df(
        database.spark,
        [
            (*state, 100 * existing_counts[state.layer] / expected_counts[state.layer])
            for state in states
        ],
        """layer string, table_name string, table_exists boolean, column_count int,
        row_count bigint, status string, layer_success_pct double""",
    )


def _inspect_table(database: Database, table: Table) -> TableState:
    if not database.has(table):
        return TableState(table.layer, table.name, table_exists=False)
    try:
        database.refresh(table)
        df = database.read(table)
        return TableState(
            table.layer, table.name, True, len(df.columns), df.count(), "SUCCESS"
        )
    except SPARK_ERRORS:
        logger.exception("%s cannot be read", table.name)
        return TableState(table.layer, table.name, table_exists=True)


def warehouse_setup_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create all core tables, load the existing bronze rows, and verify the expected tables."""
    target_db = Database(Warehouse(spark, warehouse_dir), database)
    create_warehouse(target_db)
    load_history(TableFolder(spark, source_dir), target_db.warehouse)
    # Repeat the creation, as every daily run does, so the counts below confirm it is idempotent.
    create_warehouse(target_db)
    map_concurrently(spark, target_db.refresh, PRUNABLE_TABLES)
    return verify_tables(target_db)
