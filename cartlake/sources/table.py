"""Table definitions and partition helpers."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_ID = "batch_id"
# Reserved batch IDs that streams never use: for rows backfilled from files and for compacted rows.
HISTORY_BATCH = -1
COMPACTED_BATCH = -2
# Column that preserves each row's original batch ID in compacted files.
ORIGIN_BATCH = "origin_batch_id"

# First partition column of streaming output. Null until housekeeping repartitions the row by date.
FILED_ON = "filed_on"
# Placeholder for the table's bucket count in a generated column's SQL expression.
BUCKET_COUNT = "{buckets}"

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        name: Table name, also used as its directory name.
        layer: ``bronze``, ``silver``, ``gold`` or ``monitoring``.
        columns: Columns supplied by the job, as a DDL string.
        generated: Additional columns computed on write, as ``"name type": SQL``.
        stamp: Name of an audit column holding the timestamp of the run that wrote the row.
        partition_by: Partition columns. Streaming tables end the list with ``BATCH_ID``, which
            is added to the schema automatically.
        small_partitions: Whether each partition is an aggregate small enough for one task to write.
        key: Primary key columns, for tables whose rows are updated.
        filed_by: Time column whose date housekeeping partitions by; see ``stream_output_table``.
        catalog_name: Table name in the catalog, if different from ``name``.
    """

    name: str
    layer: str
    columns: str
    generated: Mapping[str, str] = field(default_factory=dict)
    stamp: str | None = None
    partition_by: tuple[str, ...] = ()
    small_partitions: bool = False
    key: tuple[str, ...] = ()
    filed_by: str | None = None
    catalog_name: str | None = None

    @cached_property
    def column_names(self) -> list[str]:
        """The column names declared in ``columns``."""
        return StructType.fromDDL(self.columns).names

    @cached_property
    def schema(self) -> StructType:
        """The full storage schema: supplied and generated columns, audit timestamp and batch ID."""
        ddl_parts = [self.columns, *self.generated]
        if self.stamp:
            ddl_parts.append(f"{self.stamp} timestamp")
        if BATCH_ID in self.partition_by:
            ddl_parts.append(f"{BATCH_ID} bigint")
        return StructType.fromDDL(", ".join(ddl_parts))

    @property
    def compression(self) -> str:
        """The compression codec. Gold is retained for years and favors size; others favor speed."""
        return "zstd" if self.layer == "gold" else "snappy"

    def without_layout(self) -> "Table":
        """Return a definition with only the supplied columns, as delivered by a source."""
        return Table(self.name, self.layer, self.columns)


def stream_output_table(
    name: str,
    layer: str,
    columns: str,
    time_col: str,
    key: tuple[str, ...] = (),
    generated: Mapping[str, str] | None = None,
) -> Table:
    """Define a table where each micro-batch writes one partition, whatever dates it spans."""
    generated = {**(generated or {}), f"{FILED_ON} date": "date(NULL)"}
    partition_cols = (FILED_ON, BATCH_ID)
    return Table(
        name,
        layer,
        columns,
        generated,
        partition_by=partition_cols,
        key=key,
        filed_by=time_col,
    )


def partition_folder(column: str, value: object) -> str:
    """Return the Hive-style partition directory name for a date, number or null."""
    return f"{column}={NULL_PARTITION if value is None else value}"


def partition_values(paths: Iterable[str]) -> list[str]:
    """Parse the distinct non-null top-level partition values from paths like ``day=2025-03-01``."""
    values = {path.split("/")[0].partition("=")[2] for path in paths if "=" in path}
    return sorted(values - {NULL_PARTITION})


def collect_partition_values(
    df: DataFrame, partition_col: Column | str
) -> list[str | None]:
    """Collect the distinct values of a partition column (at most one per bucket or calendar day).

    Values are cast to strings because a faulty clock can produce dates Python cannot represent.
    """
    values_df = df.select(partition_col).toDF("value").distinct()
    return [
        value for (value,) in values_df.select(F.col("value").cast("string")).collect()
    ]


def in_partitions(column: str, dates: Collection[str | None]) -> Column:
    """Build a predicate matching ``dates``, as returned by ``collect_partition_values``.

    The predicate never evaluates to null and supports partition pruning.
    """
    date_literals = [F.lit(date).cast("date") for date in dates if date is not None]
    matches_date = F.isnotnull(column) & F.col(column).isin(date_literals)
    return matches_date | F.isnull(column) if None in dates else matches_date
