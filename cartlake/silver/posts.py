"""Deduplicate user posts to their latest version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.latest import latest_per_key
from cartlake.sources import TableFolder
from cartlake.sources.inputs import USER_POSTS

DEDUP_ORDER = ("ingestion_timestamp", "created_timestamp", "title", "user_id")


def get_latest_posts(posts: DataFrame) -> DataFrame:
    """Return the most recently ingested version of each post, with its source row count."""
    posts_with_id = posts.dropna(subset="post_id")
    return latest_per_key(
        posts_with_id, ["post_id"], DEDUP_ORDER, source_rows=F.count("*")
    )


def dedup_latest_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the latest version of each post."""
    return get_latest_posts(TableFolder(spark, source_dir).read(USER_POSTS))
