"""ID parsing and hash key generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_numeric_id(name: str) -> Column:
    """Parse a string ID column as a bigint, ignoring surrounding spaces and leading zeros.

    Product IDs are strings in events but numeric in the catalog. Non-integer strings and values
    that overflow 64 bits become null, so they never match in a join.
    """
    raw_id = F.col(name)
    return F.when(raw_id.rlike(r"^ *[+-]?[0-9]+ *\z"), raw_id.try_cast("bigint"))


def hash64(*columns: str, seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash of the columns that distinguishes (null, x) from (x, null)."""
    return F.xxhash64(
        F.lit(seed), *(part for name in columns for part in (F.isnull(name), name))
    )


def hash128(*columns: str) -> Column:
    """Return a 128-bit hash of the columns, for tables large enough that 64-bit keys would collide."""
    hex_hashes = (
        F.lpad(F.hex(hash64(*columns, seed=seed)), 16, "0") for seed in (0, 1)
    )
    return F.unhex(F.concat(*hex_hashes))
