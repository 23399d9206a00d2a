"""Maintain the current state of each customer from the change data capture (CDC) feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.latest import latest_per_key
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import CUSTOMER_CHANGES
from cartlake.sources.upsert import BUCKET_COLUMN, bucketed_by
from cartlake.star.customers import ATTRIBUTES, DELETE
from cartlake.streaming.runner import run_streaming_queries
from cartlake.streaming.upserts import start_upsert_stream

# A delete nulls the customer's attributes but keeps the id and sequence number as a tombstone.
# Without it, an older change arriving out of order would reinsert the customer.
CURRENT_CUSTOMERS = Table(
    "silver_customers",
    "silver",
    """customer_id string, customer_name string, email string, segment string,
    registration_date date, change_seq bigint, changed_at timestamp, is_deleted boolean""",
    generated=bucketed_by("customer_id"),
    partition_by=(BUCKET_COLUMN,),
    key=("customer_id",),
)


def start_customer_cdc_stream(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Apply inserts, updates and deletes by highest ``change_seq``, regardless of arrival order."""
    is_deleted = F.col("change_type") == DELETE
    masked_attributes = {name: F.when(~is_deleted, F.col(name)) for name in ATTRIBUTES}
    updates = changes.withColumns({"is_deleted": is_deleted, **masked_attributes})
    updates = updates.select(CURRENT_CUSTOMERS.column_names)
    deduplicate = partial(
        latest_per_key, key=CURRENT_CUSTOMERS.key, order=["change_seq"]
    )
    return start_upsert_stream(
        updates, warehouse, CURRENT_CUSTOMERS, deduplicate, every
    )


def read_current_customers(warehouse: Warehouse) -> DataFrame:
    """Return the current customers, excluding tombstones."""
    return (
        warehouse.contents(CURRENT_CUSTOMERS)
        .filter(~F.col("is_deleted"))
        .drop("is_deleted")
    )


def customer_apply_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream changes into the current customers table, handling duplicate and out-of-order rows."""
    changes = TableFolder(spark, source_dir).stream(CUSTOMER_CHANGES)
    warehouse = Warehouse(spark, warehouse_dir)
    run_streaming_queries(lambda: start_customer_cdc_stream(changes, warehouse))
    return read_current_customers(warehouse)
