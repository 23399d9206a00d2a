"""Bronze tables partitioned by category or day to enable partition pruning."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import map_concurrently
from cartlake.operators.rows import union_labelled
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.catalog import Database
from cartlake.sources.inputs import (
    INGESTION_TIME_COLUMN,
    PRODUCTS,
    USER_EVENTS,
    USER_SESSIONS,
)

# Raw categories are unsafe as partition directory names: empty strings are read back as null, some
# file systems are case-insensitive, and all limit name length. Partition by a readable prefix plus
# a hash instead, and keep the exact category in the data files.
CATEGORY_PARTITION_EXPR = "concat(left(regexp_replace({category}, '[^A-Za-z0-9]', '_'), 32), '-', md5({category}))"

PRODUCTS_BY_CATEGORY = replace(
    PRODUCTS,
    generated={
        "category_folder string": CATEGORY_PARTITION_EXPR.format(category="category")
    },
    partition_by=("category_folder",),
)
SESSIONS_BY_DAY = replace(
    USER_SESSIONS,
    generated={"start_date date": "to_date(start_time)"},
    partition_by=("start_date",),
)
EVENTS_BY_DAY = replace(
    USER_EVENTS,
    generated={"event_date date": "to_date(event_timestamp)"},
    partition_by=("event_date",),
)

# The column that holds each table's logical partition value.
PARTITION_VALUE = {
    PRODUCTS_BY_CATEGORY: "category",
    SESSIONS_BY_DAY: "start_date",
    EVENTS_BY_DAY: "event_date",
}


def read_category(database: Database, category: str | None) -> DataFrame:
    """Read the product records for one category, scanning only its partition."""
    partition_value = database.spark.sql(
        f"SELECT {CATEGORY_PARTITION_EXPR.format(category='string(:category)')}",
        {"category": category},
    ).first()[0]
    products = database.read(PRODUCTS_BY_CATEGORY)
    return products.filter(F.col("category_folder").eqNullSafe(partition_value)).select(
        PRODUCTS.column_names
    )


def partitioned_bronze_tables(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Partition products by category and sessions and events by day, and return partition stats.

    The copies reuse the source table names, so they go in the warehouse's ``partitioned`` section.
    """
    source = TableFolder(spark, source_dir)
    target = Database(Warehouse(spark, warehouse_dir).section("partitioned"), database)
    target.create()

    def write_and_summarize(table: Table) -> tuple[str, DataFrame]:
        target.create_table(table)
        target.warehouse.overwrite(table, source.read(table.without_layout()))
        target.refresh(table)
        partition_value = (
            F.col(PARTITION_VALUE[table]).cast("string").alias("partition_value")
        )
        agg_exprs = F.count("*").alias("row_count"), F.max(INGESTION_TIME_COLUMN).alias(
            "last_ingested"
        )
        return table.name, target.read(table).groupBy(partition_value).agg(*agg_exprs)

    return union_labelled(
        "table_name",
        dict(map_concurrently(spark, write_and_summarize, PARTITION_VALUE)),
    )
