"""Streaming sources for broker messages, read from Kafka or from a stored copy of the log.

Both sources use the ``TOPIC_MESSAGES`` schema, so jobs can use them interchangeably.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.sources.folder import TableFolder
from cartlake.sources.inputs import TOPIC_MESSAGES

type Subscribe = Callable[[Sequence[str]], DataFrame]


def stored_topics(source: TableFolder) -> Subscribe:
    """Return a function that streams topics from the ``topic_messages`` table in ``source``."""
    return lambda topics: source.stream(TOPIC_MESSAGES).filter(
        F.col("topic").isin(*topics)
    )


def kafka_topics(spark: SparkSession, servers: str, **options: str) -> Subscribe:
    """Return a function that streams Kafka topics. Requires the Kafka connector on the classpath.

    ``options`` are passed to the connector, e.g. ``startingOffsets``, ``maxOffsetsPerTrigger``
    or ``failOnDataLoss``.
    """

    def subscribe(topics: Sequence[str]) -> DataFrame:
        config = {
            "kafka.bootstrap.servers": servers,
            "subscribe": ",".join(topics),
            **options,
        }
        return from_kafka_records(spark.readStream.load(format="kafka", **config))

    return subscribe


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the ``TOPIC_MESSAGES`` schema."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("broker_timestamp"),
    )
