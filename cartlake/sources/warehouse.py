"""Write access to a folder of tables."""

import hashlib
from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cartlake.sources.folder import TableFolder
from cartlake.sources.scratch import create_scratch_folder
from cartlake.sources.table import BATCH_ID, BUCKET_COUNT, Table

# Spark config key for the number of buckets in a new bucketed table.
BUCKETS_SETTING = "spark.cartlake.buckets"
MIN_DEFAULT_BUCKETS = 16


class Warehouse(TableFolder):
    """Storage for output tables and the state of the jobs that write them.

    If ``root`` is omitted, a temporary directory is used for the lifetime of the application.
    Writes resolve columns by name and fail on a missing column or an incompatible type.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        run_time: datetime | None = None,
    ):
        super().__init__(spark, create_scratch_folder(spark) if root is None else root)
        self.run_time = run_time or datetime.now(UTC)

    @property
    def short_id(self) -> str:
        """Short hash of the root path, used to namespace streams and the database in a session."""
        return hashlib.sha256(self.root.encode()).hexdigest()[:12]

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def section(self, name: str) -> "Warehouse":
        """Return a nested warehouse in a subdirectory, to avoid table name collisions."""
        return Warehouse(self.spark, f"{self.root}/{name}", self.run_time)

    def state_path(self, kind: str, name: str) -> str:
        """Return a job state path. State is stored alongside the tables to keep them in sync."""
        return f"{self.root}/job_state/{kind}/{name}"

    def register_stream(self, table: Table, checkpoint_name: str) -> None:
        """Register the stream with the given checkpoint as a writer of the table."""
        self.files.make_folder(
            self.state_path("writers", f"{table.name}/streams/{checkpoint_name}")
        )

    def append_once(
        self, table: Table, read_batch: Callable[[], DataFrame], batch_id: int
    ) -> None:
        """Append a non-streaming batch idempotently. It stays open until the write completes."""
        batch_state_path = self.state_path("writers", f"{table.name}/loads/{batch_id}")
        if not self.files.exists(f"{batch_state_path}/done"):
            self.files.make_folder(batch_state_path)
            self.append_batch(table, read_batch(), batch_id)
            self.files.write_text(f"{batch_state_path}/done")

    def is_appended(self, table: Table, batch_id: int) -> bool:
        """Return whether ``append_once`` has completed for the batch."""
        return self.files.exists(
            self.state_path("writers", f"{table.name}/loads/{batch_id}/done")
        )

    def open_batches(self, table: Table) -> list[int]:
        """Return the ids of started but uncommitted batches, which may be replayed."""
        files = self.files
        writers_path = self.state_path("writers", table.name)
        load_ids = files.children(f"{writers_path}/loads")
        batch_ids = [
            n for n in load_ids if not files.exists(f"{writers_path}/loads/{n}/done")
        ]
        for checkpoint_name in files.children(f"{writers_path}/streams"):
            checkpoint_path = self.state_path("checkpoints", checkpoint_name)
            last_batch_id = max(
                map(int, files.children(f"{checkpoint_path}/offsets")), default=0
            )
            if not files.exists(f"{checkpoint_path}/commits/{last_batch_id}"):
                batch_ids.append(last_batch_id)
        return list(map(int, batch_ids))

    def is_complete(self, table: Table) -> bool:
        """Return whether an ``overwrite`` of the table has completed."""
        return self.files.exists(f"{self.location(table)}/_SUCCESS")

    def contents(self, table: Table) -> DataFrame:
        """Read the table, excluding generated columns, the audit timestamp and the batch id."""
        return self.read_or_empty(table).select(table.column_names)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and read back its contents."""
        self.overwrite(table, df)
        return self.contents(table)

    def overwrite(self, table: Table, df: DataFrame, *, regroup: bool = True) -> None:
        """Overwrite the table. Disable ``regroup`` if ``df`` is already clustered by partition."""
        settled = () if regroup else table.partition_by
        writer = self._writer(table, df, settled).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").save(self.location(table))

    def replace_partitions(
        self, table: Table, df: DataFrame, **static_partitions: object
    ) -> None:
        """Overwrite only the partitions present in ``df``.

        ``static_partitions`` supplies the partition values that are constant across all rows.
        """
        df = df.withColumns(
            {name: F.lit(value) for name, value in static_partitions.items()}
        )
        self._replace(table, df, settled=static_partitions)

    def append_batch(
        self, table: Table, df: DataFrame, batch_id: int, *, regroup: bool = True
    ) -> None:
        """Append a micro-batch. A batch replayed after a restart overwrites its own rows.

        Disable ``regroup`` to skip the shuffle if each task writes to only a few partitions.
        """
        settled = [BATCH_ID] if regroup else table.partition_by
        self._replace(table, df.withColumn(BATCH_ID, F.lit(batch_id)), settled)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows with no idempotency check, as needed for log tables."""
        self._writer(table, df).mode("append").save(self.location(table))

    def conform(self, table: Table, df: DataFrame) -> DataFrame:
        """Add generated and audit columns, then match the table's column order and types."""
        extra_columns = self.generated_columns(table)
        if table.stamp:
            extra_columns[table.stamp] = F.lit(self.run_time)
        return df.withColumns(extra_columns).select(table.schema.names).to(table.schema)

    def generated_columns(self, table: Table) -> dict[str, Column]:
        """Return the expressions for columns generated at write time, keyed by column name."""
        columns = {}
        for column_ddl, sql in table.generated.items():
            if BUCKET_COUNT in sql:
                sql = sql.replace(BUCKET_COUNT, self._bucket_count(table))
            columns[column_ddl.split()[0]] = F.expr(sql)
        return columns

    def _bucket_count(self, table: Table) -> str:
        """Return the bucket count, persisted on first write so that keys never change buckets."""
        count_path = self.state_path("buckets", table.name)
        if not self.files.exists(count_path):
            default = max(
                MIN_DEFAULT_BUCKETS, self.spark.sparkContext.defaultParallelism
            )
            self.files.write_text(
                count_path, self.spark.conf.get(BUCKETS_SETTING, str(default))
            )
        return self.files.read_text(count_path)

    def _replace(self, table: Table, df: DataFrame, settled: Collection[str]) -> None:
        writer = self._writer(table, df, settled).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.location(table))

    def _writer(
        self, table: Table, df: DataFrame, settled: Collection[str] = ()
    ) -> DataFrameWriter:
        """Build the table's writer. ``settled`` lists partition columns that need no shuffle."""
        df = self.conform(table, df)
        shuffle_keys = [name for name in table.partition_by if name not in settled]
        if shuffle_keys and table.small_partitions:
            # File open overhead dominates for small partitions, so use all cores even for few rows.
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *shuffle_keys
            )
        elif (
            shuffle_keys
            and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            # Rebalancing limits the files per partition and splits large partitions across tasks.
            # It requires adaptive query execution, which Spark disables in stateful streams.
            df = df.hint("rebalance", *shuffle_keys)
        writer = df.write.format(self.file_format).option(
            "compression", table.compression
        )
        return writer.partitionBy(*table.partition_by)
