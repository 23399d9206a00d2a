"""Hash-based surrogate keys with collision resolution.

Hashing needs no coordination between tasks and is deterministic across runs. With billions of
rows, though, a few 64-bit hash collisions are expected.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.sources.scratch import materialize


def with_unique_keys(
    df: DataFrame,
    key: str,
    natural_key: Sequence[str],
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Rehash ``natural_key`` for rows whose ``key`` is duplicated or already in ``existing_keys``.

    ``natural_key`` must be unique in ``df``. If there are no collisions, ``df`` itself is returned.
    """
    attempts = count(1)
    while not (collisions := _find_key_collisions(df, key, existing_keys)).isEmpty():
        salted_hash = F.xxhash64(*natural_key, F.lit(next(attempts)))
        new_key = F.when(F.isnull("count"), F.col(key)).otherwise(salted_hash)
        joined_df = df.join(collisions, key, "left")
        df = materialize(joined_df.withColumn(key, new_key).select(df.columns))
    return df


def _find_key_collisions(
    df: DataFrame, key: str, existing_keys: DataFrame | None
) -> DataFrame:
    keys = df.select(key, F.lit(True).alias("is_new"))
    if existing_keys is not None:
        # With few new keys, Spark can run this semi join without shuffling all existing keys.
        conflicting_keys = existing_keys.select(key).join(
            df.select(key), key, "left_semi"
        )
        keys = keys.union(conflicting_keys.select(key, F.lit(False)))
    return (
        keys.groupBy(key)
        .agg(F.count("*").alias("count"), F.bool_or("is_new").alias("is_new"))
        .filter((F.col("count") > 1) & F.col("is_new"))
    )
