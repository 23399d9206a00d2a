"""The customer dimension with full history (SCD Type 2).

History has a daily grain. The change feed is deduplicated to one change per customer and day before
sorting, so window size is bounded by the number of days, however often a customer changes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.operators.joins import asof_join, lookup_join
from cartlake.operators.latest import latest_per_key
from cartlake.operators.rules import count_rule_failures
from cartlake.operators.surrogates import with_unique_keys
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import CUSTOMER_CHANGES

DELETE = "delete"
ATTRIBUTES = ("customer_name", "email", "segment", "registration_date")
VERSION_KEY_COLUMNS = ("customer_id", "effective_date")

DIM_CUSTOMER = Table(
    "dim_customer",
    "gold",
    """customer_key bigint, customer_id string, customer_name string, email string, segment string,
    registration_date date, effective_date date, expiry_date date, is_current boolean,
    version int""",
)


def get_latest_daily_changes(changes: DataFrame) -> DataFrame:
    """Return the last committed change for each customer and effective date."""
    dated_changes = changes.withColumn("effective_date", F.to_date("changed_at"))
    dated_changes = dated_changes.select(
        *VERSION_KEY_COLUMNS, "change_seq", "change_type", *ATTRIBUTES
    )
    return latest_per_key(dated_changes, VERSION_KEY_COLUMNS, ["change_seq"])


def customer_history(changes: DataFrame) -> DataFrame:
    """Return one row per version, valid from ``effective_date`` until ``expiry_date`` (exclusive).

    A delete expires a version without creating a new one, and no-op changes are ignored. The
    surrogate key hashes customer id and effective date, so it is stable across reruns and
    corrections to history.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("effective_date")
    state = F.when(F.col("change_type") != DELETE, F.struct(*ATTRIBUTES))
    return (
        get_latest_daily_changes(changes)
        .withColumn("alters", ~state.eqNullSafe(F.lag(state).over(customer_window)))
        .filter("alters")
        .withColumn("expiry_date", F.lead("effective_date").over(customer_window))
        .filter(F.col("change_type") != DELETE)
        .select(
            F.xxhash64(*VERSION_KEY_COLUMNS).alias("customer_key"),
            "customer_id",
            *ATTRIBUTES,
            "effective_date",
            "expiry_date",
            F.isnull("expiry_date").alias("is_current"),
            F.row_number().over(customer_window).alias("version"),
        )
    )


def count_history_violations(dimension: DataFrame) -> DataFrame:
    """Count violations of each SCD rule the fact tables rely on, using ``count_rule_failures``."""
    customer_window = Window.partitionBy("customer_id").orderBy("effective_date")
    start = F.col("effective_date")
    end = F.col("expiry_date")
    is_current = F.col("is_current")
    next_start = F.lead(start).over(customer_window)
    rules = {
        "no_overlap": next_start.isNull() | (end.isNotNull() & (end <= next_start)),
        "one_current_version": ~is_current
        | (F.count_if(is_current).over(customer_window) == 1),
        "ends_after_start": end > start,
        "current_means_open": is_current == end.isNull(),
    }
    return count_rule_failures(dimension, rules)


def validate_history(dimension: DataFrame) -> None:
    """Raise ``ValueError`` if the dimension violates any SCD rule."""
    rule_counts = count_history_violations(dimension).collect()
    violations = {
        row.rule_name: row.failed_rows for row in rule_counts if row.failed_rows
    }
    if violations:
        raise ValueError(f"the customer dimension is inconsistent: {violations}")


def with_customer_version(df: DataFrame, dimension: DataFrame, day: str) -> DataFrame:
    """Add ``customer_key`` and ``segment`` of the version valid on ``day``; null if there is none.

    An as-of join resolves each distinct customer and day once, followed by an equi-join to ``df``.
    A range join would compare every row of a high-volume customer with all of its versions.
    """
    join_keys = ["customer_id", day]
    versions = dimension.select(
        "customer_id",
        F.col("effective_date").alias(day),
        "expiry_date",
        "customer_key",
        "segment",
    )
    valid_versions = asof_join(
        df.select(join_keys).distinct(), versions, *join_keys
    ).filter(F.isnull("expiry_date") | (F.col(day) < F.col("expiry_date")))
    return lookup_join(df, valid_versions.drop("expiry_date"), join_keys)


def rebuild_customer_dimension(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the dimension from the full change feed, then validate and return it."""
    dimension = warehouse.publish(DIM_CUSTOMER, customer_history(changes))
    rekeyed = with_unique_keys(dimension, "customer_key", VERSION_KEY_COLUMNS)
    if rekeyed is not dimension:
        dimension = warehouse.publish(DIM_CUSTOMER, rekeyed)
    validate_history(dimension)
    return dimension


def dim_customer_scd2(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and write the SCD Type 2 customer dimension from the full change feed."""
    changes = TableFolder(spark, source_dir).read(CUSTOMER_CHANGES)
    return rebuild_customer_dimension(changes, Warehouse(spark, warehouse_dir))
