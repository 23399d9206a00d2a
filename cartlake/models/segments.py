"""Customer segmentation using behavioral clustering instead of fixed thresholds."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.defaults import AS_OF
from cartlake.functions.events import event_date, is_before, is_purchase
from cartlake.sources import TableFolder
from cartlake.sources.inputs import USER_EVENTS
from cartlake.sources.scratch import materialize

FEATURE_COLUMNS = ("recency_days", "active_days", "purchases")
NUM_SEGMENTS = 4
MAX_ITERATIONS = 50
# Training converges when no centroid moves more than this many standard deviations.
TOLERANCE = 0.005
SEED = 1


def build_customer_features(events: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency, active days and purchase count before ``as_of``."""
    return (
        events.dropna(subset="user_id")
        .filter(is_before(as_of))
        .groupBy(F.col("user_id").alias("customer_id"))
        .agg(
            F.datediff(F.lit(as_of), F.max(event_date())).alias("recency_days"),
            F.count_distinct(event_date()).alias("active_days"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )


def segment_customers(
    customers: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add ``segment_id`` using k-means on log-transformed, standardized features.

    Segments are numbered from least to most engaged, so that IDs are comparable
    across runs.
    """
    customers = materialize(customers)
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    stats = customers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        # The input is empty, or every feature has zero variance.
        return customers.withColumn("segment_id", F.lit(0))
    scaled_features = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats, strict=True)
    )
    feature_vector = array_to_vector(F.array(*scaled_features)).alias("features")

    # Features are small integers, so even a billion customers yield few distinct, weighted points.
    training_df = (
        customers.groupBy(*FEATURE_COLUMNS).count().select(feature_vector, "count")
    )
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=SEED,
    )
    model = kmeans.fit(training_df)

    engagement_scores = [
        days + purchases - recency
        for recency, days, purchases in model.clusterCenters()
    ]
    ranks = [sorted(engagement_scores).index(score) for score in engagement_scores]
    segment_id = F.get(F.lit(ranks), F.col("prediction")).alias("segment_id")
    return model.transform(customers.select("*", feature_vector)).select(
        *customers.columns, segment_id
    )


def customer_segments(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into four segments by recency, activity and purchases."""
    events = TableFolder(spark, source_dir).read(USER_EVENTS)
    return segment_customers(build_customer_features(events, as_of))
