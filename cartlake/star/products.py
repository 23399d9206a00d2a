"""The product dimension and point-in-time views of the catalog."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.defaults import AS_OF, INACTIVITY_DAYS
from cartlake.functions.events import is_purchase
from cartlake.functions.ids import parse_numeric_id
from cartlake.functions.times import hour_number
from cartlake.operators.joins import asof_join, lookup_join
from cartlake.operators.latest import latest_per_key
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import INGESTION_TIME_COLUMN, PRODUCTS

# The latest record is chosen by ingestion time; the attributes break ties within a batch.
ATTRIBUTES = ("category", "title", "price")
RECORD_ORDER = (INGESTION_TIME_COLUMN, *ATTRIBUTES)

DIM_PRODUCT = Table(
    "dim_product",
    "gold",
    """product_key bigint, product_id string, product_name string, category string, price double,
    created_date date, is_active boolean""",
)


def build_product_dimension(products: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return the latest record for each product, flagged as active if it was ingested recently.

    The surrogate key is a hash of the product id. The hash is one-to-one for a single 64-bit
    integer, so keys never collide, and they remain stable as other products are added.
    """
    latest = latest_per_key(
        products.dropna(subset="product_id").select(
            "product_id", *RECORD_ORDER, "ingestion_date"
        ),
        ["product_id"],
        RECORD_ORDER,
        created_date=F.min("ingestion_date"),
    )
    return latest.select(
        F.xxhash64("product_id").alias("product_key"),
        F.col("product_id").cast("string"),
        F.col("title").alias("product_name"),
        "category",
        "price",
        "created_date",
        (F.datediff(F.lit(as_of), INGESTION_TIME_COLUMN) <= INACTIVITY_DAYS).alias(
            "is_active"
        ),
    )


def with_product_attributes(
    df: DataFrame, dimension: DataFrame, *columns: str
) -> DataFrame:
    """Add product dimension columns to a DataFrame whose ``product_id`` is an unparsed string."""
    lookup = dimension.select(
        F.col("product_id").cast("bigint").alias("_product"), *columns
    )
    df = df.withColumn("_product", parse_numeric_id("product_id"))
    return lookup_join(df, lookup, "_product").drop("_product")


def join_orders_to_catalog_as_of(
    events: DataFrame, products: DataFrame, **measures: Column
) -> DataFrame:
    """Join timestamped purchases to the catalog ``category`` and ``price`` as of purchase time.

    Returns one row per product and ``event_timestamp``, with ``measures`` aggregated over its
    purchases. Category and price are null if the product was not in the catalog yet.
    """
    join_keys = ["product_id", "event_timestamp"]
    orders = (
        events.filter(is_purchase() & F.isnotnull("event_timestamp"))
        .withColumn("product_id", parse_numeric_id("product_id"))
        .groupBy(join_keys)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    records = products.dropna(subset="product_id").select(
        "product_id",
        F.col(INGESTION_TIME_COLUMN).alias("event_timestamp"),
        "category",
        "price",
    )
    versions = latest_per_key(records, join_keys, ["category", "price"])
    return asof_join(
        orders, versions, *join_keys, period=hour_number("event_timestamp")
    )


def get_catalog_changes(products: DataFrame, since: date, until: date) -> DataFrame:
    """Return old and new values of products added or changed between two dates (at midnight).

    Both snapshots are computed in one aggregation, so the catalog is scanned once with no join.
    """

    def is_ingested_before(cutoff: date) -> Column:
        return F.col(INGESTION_TIME_COLUMN) < F.lit(cutoff).cast("timestamp")

    record = F.struct(*RECORD_ORDER)
    snapshots = (
        products.filter(F.isnotnull("product_id") & is_ingested_before(until))
        .groupBy("product_id")
        .agg(
            F.max(F.when(is_ingested_before(since), record)).alias("old"),
            F.max(record).alias("new"),
        )
    )
    old, new = (
        F.col(side).dropFields(INGESTION_TIME_COLUMN) for side in ("old", "new")
    )
    return snapshots.filter(~old.eqNullSafe(new)).select(
        "product_id",
        F.when(old.isNull(), "added").otherwise("changed").alias("change_kind"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("title", "category", "price")
            for side in ("old", "new")
        ),
    )


def dim_product(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the product dimension: each product's latest record with a stable surrogate key."""
    products = TableFolder(spark, source_dir).read(PRODUCTS)
    return Warehouse(spark, warehouse_dir).publish(
        DIM_PRODUCT, build_product_dimension(products, as_of)
    )


def product_snapshot_diff(
    spark: SparkSession,
    source_dir: str,
    since: date = date(2025, 1, 1),
    until: date = date(2025, 2, 1),
) -> DataFrame:
    """List the products added or changed between two catalog snapshots."""
    return get_catalog_changes(
        TableFolder(spark, source_dir).read(PRODUCTS), since, until
    )
