"""Incremental merge for the SCD Type 2 customer dimension.

A late or backdated change can split, merge or remove existing versions, or turn an earlier no-op
update into a real change. The dimension alone is not enough to resolve this, so all loaded changes
are retained and history is rebuilt for only the customers in each load. The changes are bucketed
like the dimension, so a load reads past changes from the affected buckets only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.functions.measures import total
from cartlake.operators.joins import lookup_join
from cartlake.operators.rows import concat_single_rows
from cartlake.operators.surrogates import with_unique_keys
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import CUSTOMER_CHANGES
from cartlake.sources.loads import load_by_month
from cartlake.sources.scratch import materialize
from cartlake.sources.table import collect_partition_values
from cartlake.sources.upsert import BUCKET_COLUMN, UpdatableTable, bucketed_by
from cartlake.star.customers import (
    ATTRIBUTES,
    DIM_CUSTOMER,
    VERSION_KEY_COLUMNS,
    customer_history,
    validate_history,
)

MERGED_CUSTOMERS = Table(
    "dim_customer_merged",
    "gold",
    DIM_CUSTOMER.columns,
    generated=bucketed_by("customer_id"),
    partition_by=(BUCKET_COLUMN,),
)
LOADED_CHANGES = Table(
    "silver_customer_changes",
    "silver",
    f"{CUSTOMER_CHANGES.columns}, load_id string",
    generated=bucketed_by("customer_id"),
    partition_by=(BUCKET_COLUMN, "load_id"),
)
MERGE_LOG = Table(
    "dim_customer_merge_log",
    "monitoring",
    """load_id string, change_count bigint, versions_added bigint, versions_removed bigint,
    versions_updated bigint, total_versions bigint, current_versions bigint""",
    generated={"current_gain bigint": "current_gain"},
    stamp="processed_at",
    partition_by=("load_id",),
)


def merge_customer_load(warehouse: Warehouse, load_id: str, changes: DataFrame) -> bool:
    """Merge one load into the dimension and log its metrics. Return False if already merged."""
    customers = changes.select("customer_id").distinct()

    def rebuild_partitions(existing: DataFrame) -> DataFrame:
        # Both writes overwrite only this load's partitions, so a failed load is safe to retry.
        warehouse.replace_partitions(
            LOADED_CHANGES, changes.distinct(), load_id=load_id
        )
        change_history = _read_change_history(warehouse, customers)
        before = existing.join(customers, "customer_id", "left_semi")
        pairs = materialize(_pair_versions(before, customer_history(change_history)))
        dimension = warehouse.contents(MERGED_CUSTOMERS)
        prior_loads = set(warehouse.partition_values(MERGE_LOG)) - {load_id}
        metrics = _summarize_merge(
            changes, pairs, warehouse.read_partitions(MERGE_LOG, prior_loads)
        )
        after, _ = run_concurrently(
            warehouse.spark,
            lambda: _assign_surrogate_keys(pairs, dimension),
            lambda: warehouse.replace_partitions(MERGE_LOG, metrics, load_id=load_id),
        )
        return existing.join(customers, "customer_id", "left_anti").unionByName(after)

    target = UpdatableTable(warehouse, MERGED_CUSTOMERS)
    return target.rewrite_partitions(
        load_id, target.partitions_of(changes), rebuild_partitions
    )


def _read_change_history(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    buckets = collect_partition_values(
        customers, warehouse.generated_columns(LOADED_CHANGES)[BUCKET_COLUMN]
    )
    loaded_changes = warehouse.read_partitions(LOADED_CHANGES, buckets).drop(
        BUCKET_COLUMN
    )
    return lookup_join(loaded_changes, customers, "customer_id", "left_semi")


def _pair_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join versions into ``old`` and ``new`` structs; the missing side is null."""
    old = before.select(*VERSION_KEY_COLUMNS, F.struct("*").alias("old"))
    new = after.select(*VERSION_KEY_COLUMNS, F.struct("*").alias("new"))
    return old.join(new, list(VERSION_KEY_COLUMNS), "full").select("old", "new")


def _assign_surrogate_keys(pairs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the rebuilt versions. Matched versions keep their key; added ones get an unused key."""
    with_old_key = F.col("new").withField("customer_key", F.col("old.customer_key"))
    matched = pairs.dropna().withColumn("new", with_old_key).select("new.*")
    added = pairs.filter(F.isnull("old")).select("new.*")
    return matched.union(
        with_unique_keys(added, "customer_key", VERSION_KEY_COLUMNS, dimension)
    )


def _summarize_merge(
    changes: DataFrame, pairs: DataFrame, prior_log: DataFrame
) -> DataFrame:
    """Return one row of merge metrics, with running totals continued from ``prior_log``."""
    old, new = F.col("old"), F.col("new")
    is_matched = old.isNotNull() & new.isNotNull()
    old_values, new_values = (
        F.struct(*(side[name].alias(name) for name in ("expiry_date", *ATTRIBUTES)))
        for side in (old, new)
    )
    metrics = concat_single_rows(
        changes.agg(F.count_distinct("change_seq").alias("change_count")),
        prior_log.agg(
            total(F.col("versions_added") - F.col("versions_removed")).alias("total"),
            total("current_gain").alias("current"),
        ),
        pairs.agg(
            F.count_if(old.isNull()).alias("versions_added"),
            F.count_if(new.isNull()).alias("versions_removed"),
            F.count_if(is_matched & (old_values != new_values)).alias(
                "versions_updated"
            ),
            (F.count(new) - F.count(old)).alias("total_gain"),
            (F.count_if("new.is_current") - F.count_if("old.is_current")).alias(
                "current_gain"
            ),
        ),
    )
    return metrics.withColumns(
        {
            "total_versions": F.col("total") + F.col("total_gain"),
            "current_versions": F.col("current") + F.col("current_gain"),
        }
    )


def dim_customer_scd2_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the dimension in monthly loads and return per-load metrics.

    Late changes for an already loaded month are reported separately, as ``yyyy-MM.2`` and so on.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    changes = TableFolder(spark, source_dir).read(CUSTOMER_CHANGES)
    load_by_month(
        warehouse, MERGED_CUSTOMERS.name, changes, "published_at", merge_customer_load
    )
    validate_history(warehouse.contents(MERGED_CUSTOMERS))
    return warehouse.contents(MERGE_LOG).withColumnRenamed("load_id", "load_month")
