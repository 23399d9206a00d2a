"""Convert standalone Parquet files to catalog tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import map_concurrently
from cartlake.session import SPARK_ERRORS
from cartlake.sources import TableFolder, Warehouse
from cartlake.sources.catalog import Database
from cartlake.sources.inputs import (
    INGESTION_TIME_COLUMN,
    PRODUCTS,
    USER_EVENTS,
    USER_POSTS,
    WEATHER,
)
from cartlake.sources.local_rows import create_local_df

logger = logging.getLogger(__name__)

CONVERTED_TABLES = (PRODUCTS, USER_EVENTS, USER_POSTS, WEATHER)

REPORT_COLUMNS = """table_name string, source_rows bigint, table_rows bigint, column_count int,
    distinct_rows bigint, last_ingested timestamp, error string"""


def convert_files(database: Database, patterns: Mapping[str, str]) -> DataFrame:
    """Create or replace a table for each name and path pattern, and validate it by reading it back.

    Returns one report row per table. A failed conversion is recorded in the ``error`` column and
    does not stop the others.
    """
    database.create()

    def try_convert(name: str) -> tuple:
        try:
            return _convert_table(database, name, patterns[name])
        except SPARK_ERRORS as error:
            logger.exception("%s could not be converted", name)
            return (name, None, None, None, None, None, str(error))

    spark = database.spark
    return create_local_df(
        spark, map_concurrently(spark, try_convert, patterns), REPORT_COLUMNS
    )


def _convert_table(database: Database, name: str, pattern: str) -> tuple:
    source_df = database.spark.read.parquet(pattern)
    writer = source_df.write.option("path", f"{database.warehouse.root}/{name}")
    writer.saveAsTable(
        database.table_name(name), database.warehouse.file_format, mode="overwrite"
    )

    table_df = database.spark.table(database.table_name(name))
    ingested_at = (
        F.col(INGESTION_TIME_COLUMN)
        if INGESTION_TIME_COLUMN in table_df.columns
        else F.lit(None).cast("timestamp")
    )
    stats_df = table_df.agg(
        F.count("*").alias("table_rows"),
        F.lit(len(table_df.columns)).alias("column_count"),
        F.count_distinct(F.struct("*")).alias("distinct_rows"),
        F.max(ingested_at).alias("last_ingested"),
    )
    # Collect via Arrow to get a timezone-aware timestamp, independent of the driver's time zone.
    (stats,) = stats_df.toArrow().to_pylist()
    source_rows = source_df.count()
    error = None if stats["table_rows"] == source_rows else "the row counts differ"
    return (name, source_rows, *stats.values(), error)


def convert_files_to_tables(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Copy bronze files into catalog tables. Failures are logged and reported with null metrics."""
    source = TableFolder(spark, source_dir)
    patterns = {
        table.name.removeprefix("bronze_"): source.location(table)
        for table in CONVERTED_TABLES
    }
    target = Database(Warehouse(spark, warehouse_dir), database)
    return convert_files(target, patterns).drop("error")
