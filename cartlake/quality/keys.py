"""Business key uniqueness and referential integrity checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.ids import parse_numeric_id, hash64
from cartlake.functions.measures import percent, total
from cartlake.operators.rows import union_labelled
from cartlake.sources import TableFolder, inputs

BUSINESS_KEYS = {
    inputs.USER_EVENTS: "event_id",
    inputs.API_LOGS: "log_id",
    inputs.USER_POSTS: "post_id",
    inputs.USER_SESSIONS: "session_id",
    inputs.PRODUCTS: "product_id",
}
DUPLICATE_PCT_THRESHOLD = 0.1


def duplicate_report(df: DataFrame, key: str) -> DataFrame:
    """Summarize duplicates on ``key`` in one row, distinguishing redeliveries from conflicts.

    Rows with the same key conflict if they differ in any column except ingestion time. They are
    compared by hash, so only the key and three numbers are shuffled.
    """
    row_hash = hash64(
        *(
            name
            for name in df.columns
            if name not in (key, inputs.INGESTION_TIME_COLUMN)
        )
    )
    key_stats_df = df.groupBy(key).agg(
        F.count("*").alias("rows"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicts"),
    )
    has_key = F.isnotnull(key)
    row_count = F.col("rows")
    report = key_stats_df.agg(
        total(F.when(~has_key, row_count)).alias("null_key_rows"),
        total(F.when(has_key, row_count)).alias("keyed_rows"),
        F.count(key).alias("distinct_keys"),
        total(F.when(has_key, row_count - 1)).alias("duplicate_rows"),
        F.count_if(has_key & F.col("conflicts")).alias("conflicting_keys"),
    )
    pct = F.zeroifnull(percent(F.col("duplicate_rows"), F.col("keyed_rows")))
    return report.withColumns(
        {"duplicate_pct": pct, "passed": pct < DUPLICATE_PCT_THRESHOLD}
    )


def orphan_report(
    child_df: DataFrame,
    foreign_key: Column | str,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Return a one-row summary of child rows whose non-null ``foreign_key`` matches no parent.

    A string foreign key is parsed as a number if the parent key is numeric. Child rows are
    aggregated by foreign key before the join to avoid skew from hot keys.
    """
    key_counts_df = (
        child_df.select(foreign_key).toDF("pointer").dropna().groupBy("pointer").count()
    )
    parent_keys_df = parent_df.select(parent_key).toDF("parent").distinct()
    same_type = (
        key_counts_df.schema["pointer"].dataType
        == parent_keys_df.schema["parent"].dataType
    )
    join_key = F.col("pointer") if same_type else parse_numeric_id("pointer")
    is_orphan = F.isnull("parent")
    return key_counts_df.join(parent_keys_df, join_key == F.col("parent"), "left").agg(
        total("count").alias("checked_rows"),
        total(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        (F.count_if(is_orphan) == 0).alias("passed"),
    )


def dq_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate business keys in each bronze table."""
    source = TableFolder(spark, source_dir)
    reports = {
        table.name: duplicate_report(source.read(table), key)
        for table, key in BUSINESS_KEYS.items()
    }
    return union_labelled("table_name", reports)


def dq_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows whose product, customer or session is missing from its parent table."""
    read = TableFolder(spark, source_dir).read
    events = read(inputs.USER_EVENTS)
    products = (read(inputs.PRODUCTS), "product_id")
    customers = (read(inputs.CUSTOMER_CHANGES), "customer_id")
    sessions = (read(inputs.USER_SESSIONS), "session_id")
    author_id = F.col("user_id").cast("string")
    reports = {
        "events_product": orphan_report(events, "product_id", *products),
        "metrics_product": orphan_report(
            read(inputs.PRODUCT_METRICS), "product_id", *products
        ),
        "events_customer": orphan_report(events, "user_id", *customers),
        "events_session": orphan_report(events, "session_id", *sessions),
        "posts_customer": orphan_report(read(inputs.USER_POSTS), author_id, *customers),
    }
    return union_labelled("relation_name", reports)
