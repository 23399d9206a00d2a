"""Point-in-time snapshots of customer session and purchase features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.defaults import AS_OF
from cartlake.functions.events import event_date, is_before, is_purchase, purchase_value
from cartlake.functions.measures import true_ratio, total
from cartlake.functions.times import MINUTE, seconds_between
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import USER_EVENTS

CONVERSION_FEATURES = Table(
    "gold_customer_conversion_features",
    "gold",
    """customer_id string, feature_date date, total_sessions bigint, avg_session_duration double,
    conversion_rate double, lifetime_value double, engagement_score double""",
    stamp="processed_at",
    partition_by=("feature_date",),
)


def conversion_features(events: DataFrame, as_of: date) -> DataFrame:
    """Compute one row of features per customer, using only events before ``as_of``.

    Durations are in minutes. Engagement is the fraction of active days between the customer's
    first and last visit.
    """
    history = events.dropna(subset="user_id").filter(is_before(as_of))
    seconds = seconds_between(F.min("event_timestamp"), F.max("event_timestamp"))
    session_features = (
        history.dropna(subset="session_id")
        .groupBy("user_id", "session_id")
        .agg(
            (seconds / MINUTE).alias("minutes"),
            F.count_if(is_purchase()).alias("purchases"),
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.avg("minutes").alias("avg_session_duration"),
            true_ratio(F.col("purchases") > 0).alias("conversion_rate"),
        )
    )
    observed_days = F.datediff(F.max(event_date()), F.min(event_date())) + 1
    customer_features = history.groupBy("user_id").agg(
        total(purchase_value()).alias("lifetime_value"),
        (F.count_distinct(event_date()) / observed_days).alias("engagement_score"),
    )
    return customer_features.join(session_features, "user_id", "left").select(
        F.col("user_id").alias("customer_id"),
        F.lit(as_of).alias("feature_date"),
        F.zeroifnull("sessions").alias("total_sessions"),
        "avg_session_duration",
        "conversion_rate",
        "lifetime_value",
        "engagement_score",
    )


def gold_customer_conversion_features(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write each customer's session, conversion, value and engagement features for one date.

    Partitions for other dates are left unchanged.
    """
    features = conversion_features(
        TableFolder(spark, source_dir).read(USER_EVENTS), as_of
    )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace_partitions(CONVERSION_FEATURES, features, feature_date=as_of)
    return warehouse.contents(CONVERSION_FEATURES).filter(
        F.col("feature_date") == as_of
    )
