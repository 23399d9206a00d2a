"""Churn and time-to-next-purchase prediction.

Both models train on a historical snapshot: features as of one horizon before the cutoff, and labels
from then until the cutoff. They then score the features as of the cutoff. Later events only supply
the actual outcomes reported alongside the predictions.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.defaults import AS_OF, INACTIVITY_DAYS
from cartlake.functions.events import event_date, is_before, is_purchase
from cartlake.functions.measures import total
from cartlake.gold.features import CONVERSION_FEATURES, conversion_features
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import USER_EVENTS
from cartlake.sources.scratch import materialize

HORIZON_DAYS = INACTIVITY_DAYS
# A fixed lookback window keeps features consistent between training and inference.
LOOKBACK_DAYS = 60
REGULARIZATION = 0.01

# The latest cutoff whose outcomes are fully observed by the default as-of date.
BACKTEST_CUTOFF = AS_OF - timedelta(HORIZON_DAYS)

CUSTOMER_OUTLOOK = Table(
    "gold_customer_outlook",
    "gold",
    f"{CONVERSION_FEATURES.columns}, churn_probability double, next_purchase_days int",
    stamp="processed_at",
    partition_by=("feature_date",),
)


def build_customer_snapshot(events: DataFrame, cutoff: date) -> DataFrame:
    """Build features, and labels over the horizon, for each customer seen before ``cutoff``."""
    daily_activity = (
        events.dropna(subset="user_id")
        .filter(is_before(cutoff + timedelta(HORIZON_DAYS)))
        .groupBy("user_id", F.datediff(F.lit(cutoff), event_date()).alias("days_ago"))
        .agg(
            F.count("*").alias("events"),
            (F.count_if(is_purchase()) > 0).alias("bought"),
        )
    )
    days_ago = F.col("days_ago")
    has_purchase = F.col("bought")
    before_cutoff = days_ago > 0
    in_lookback = days_ago.between(1, LOOKBACK_DAYS)
    days_to_purchase = F.min(F.when(~before_cutoff & has_purchase, -days_ago))
    return (
        daily_activity.groupBy(F.col("user_id").alias("customer_id"))
        .agg(
            F.min(F.when(before_cutoff, days_ago)).alias("days_inactive"),
            F.max(days_ago).alias("days_known"),
            F.count_if(before_cutoff & has_purchase).alias("purchase_days"),
            F.count_if(days_ago.between(1, HORIZON_DAYS)).alias("recent_visit_days"),
            F.count_if(in_lookback).alias("lookback_visit_days"),
            F.count_if(in_lookback & has_purchase).alias("lookback_purchase_days"),
            total(F.when(in_lookback, F.col("events"))).alias("lookback_events"),
            F.bool_and(before_cutoff).alias("churned"),
            F.coalesce(days_to_purchase, F.lit(HORIZON_DAYS)).alias("actual_days"),
        )
        .dropna(subset="days_inactive")
    )


class Forecaster:
    """Scores the customers seen before ``cutoff`` using models trained only on earlier events."""

    def __init__(self, events: DataFrame, cutoff: date):
        self.customers = build_customer_snapshot(events, cutoff)
        self._rehearsal = materialize(
            build_customer_snapshot(events, cutoff - timedelta(HORIZON_DAYS))
        )

    def with_churn_probability(self, customers: DataFrame) -> DataFrame:
        """Add the probability that a customer is inactive for the entire horizon."""
        return self._with_share(
            customers, F.col("churned").cast("double"), "churn_probability"
        )

    def with_next_purchase_days(self, customers: DataFrame) -> DataFrame:
        """Add the expected number of days until the next purchase, capped at the horizon."""
        output_col = "next_purchase_days"
        customers = self._with_share(
            customers, F.col("actual_days") / HORIZON_DAYS, output_col
        )
        return customers.withColumn(
            output_col, F.round(F.col(output_col) * HORIZON_DAYS).cast("int")
        )

    def _with_share(self, customers: DataFrame, target: Column, name: str) -> DataFrame:
        """Predict a fractional target in [0, 1] using weighted logistic regression.

        A target of 0.3 becomes a positive example with weight 0.3 and a negative one with 0.7.
        """
        mean = self._rehearsal.agg(F.avg(target)).first()[0]
        if mean in (None, 0, 1):
            # Predict a constant when the training set is empty or has a single class.
            return customers.withColumn(name, F.lit(0.5 if mean is None else mean))
        weighted_labels = F.posexplode(F.array(1 - target, target)).alias(
            "label", "weight"
        )
        training_df = self._rehearsal.select(_feature_vector(), weighted_labels).filter(
            F.col("weight") > 0
        )
        model = LogisticRegression(weightCol="weight", regParam=REGULARIZATION).fit(
            training_df
        )
        predictions = model.transform(customers.select("*", _feature_vector()))
        return predictions.select(
            *customers.columns, vector_to_array("probability")[1].alias(name)
        )


def _feature_vector() -> Column:
    """Build log-scaled features so kiosk accounts with millions of events don't dominate the fit."""
    capped_durations = [
        F.least(name, F.lit(LOOKBACK_DAYS)) for name in ("days_inactive", "days_known")
    ]
    count_cols = [
        "recent_visit_days",
        "lookback_visit_days",
        "lookback_purchase_days",
        "lookback_events",
    ]
    return array_to_vector(
        F.array(*map(F.log1p, [*capped_durations, *count_cols]))
    ).alias("features")


def predict_churn(
    spark: SparkSession, source_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Backtest 30-day churn at a historical cutoff, returning predictions and actuals."""
    forecaster = Forecaster(TableFolder(spark, source_dir).read(USER_EVENTS), cutoff)
    predictions = forecaster.with_churn_probability(forecaster.customers)
    return predictions.select(
        "customer_id", "days_inactive", "churned", "churn_probability"
    )


def predict_next_purchase(
    spark: SparkSession, source_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return each buyer's predicted and actual days to next purchase after a historical cutoff."""
    forecaster = Forecaster(TableFolder(spark, source_dir).read(USER_EVENTS), cutoff)
    buyers = forecaster.customers.filter(F.col("purchase_days") > 0)
    predictions = forecaster.with_next_purchase_days(buyers)
    return predictions.select(
        "customer_id", "purchase_days", "actual_days", "next_purchase_days"
    )


def gold_customer_outlook(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write customer features with churn and next-purchase predictions for ``as_of``."""
    events = TableFolder(spark, source_dir).read(USER_EVENTS)
    forecaster = Forecaster(events, as_of)
    predictions = forecaster.with_churn_probability(forecaster.customers)
    predictions = forecaster.with_next_purchase_days(predictions)
    outlook = conversion_features(events, as_of).join(predictions, "customer_id")
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace_partitions(CUSTOMER_OUTLOOK, outlook, feature_date=as_of)
    return warehouse.contents(CUSTOMER_OUTLOOK).filter(F.col("feature_date") == as_of)
