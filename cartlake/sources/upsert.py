"""Exactly-once upserts into a partitioned table.

Plain files do not support MERGE, and additive updates must not be applied twice. The new contents
of the affected partitions are therefore written to a staging directory before being published to
the table. If a run fails while publishing, the staged rows remain and the next run finishes
publishing them instead of merging again. Concurrent writers to a table are not supported.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.sources.steps import StepLog
from cartlake.sources.table import (
    BUCKET_COUNT,
    Table,
    partition_folder,
    collect_partition_values,
)
from cartlake.sources.warehouse import Warehouse

BUCKET_COLUMN = "bucket"

type Rewrite = Callable[[DataFrame], DataFrame]


def bucketed_by(key: str) -> dict[str, str]:
    """Define a generated ``BUCKET_COLUMN`` that hashes ``key``, for tables with no date partition.

    A bucket is the unit of rewriting, not of parallelism: a large one spans many files and tasks.
    """
    return {f"{BUCKET_COLUMN} int": f"pmod(xxhash64({key}), {BUCKET_COUNT})"}


class UpdatableTable:
    """A table updated in named, idempotent steps and partitioned by one date or numeric column."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self.warehouse = warehouse
        self.table = table
        (self._partition,) = table.partition_by
        self.steps = StepLog(warehouse, table.name)
        self._staging = warehouse.state_path("staging", table.name)
        self._manifest = f"{self._staging}/_manifest.json"

    def upsert(self, step: str, changes: DataFrame, combine: Rewrite) -> bool:
        """Merge ``changes`` with the existing rows, using ``combine`` to reduce to one row per key.

        Only the partitions affected by ``changes`` are read and rewritten, so the key must
        determine the partition. Only rows whose key appears in ``changes`` are combined. Return
        False if the step was already applied.
        """
        keys = changes.select(F.struct(*self.table.key).alias("_changed"))
        join_cond = F.struct(*self.table.key) == F.col("_changed")

        def merge(existing_df: DataFrame) -> DataFrame:
            affected_df = existing_df.join(keys, join_cond, "left_semi").unionByName(
                changes
            )
            return existing_df.join(keys, join_cond, "left_anti").unionByName(
                combine(affected_df)
            )

        return self.rewrite_partitions(step, self.partitions_of(changes), merge)

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the values of the partitions that ``df`` would be written to."""
        generated = self.warehouse.generated_columns(self.table)
        return collect_partition_values(
            df, generated.get(self._partition, self._partition)
        )

    def rewrite_partitions(
        self, step: str, values: Sequence[str | None], rewrite: Rewrite
    ) -> bool:
        """Overwrite the given partitions with the result of applying ``rewrite`` to their rows.

        The result may also create new partitions. Return False if the step was already applied.
        """
        self.finish_interrupted_step()
        if self.steps.is_done(step):
            return False
        existing_df = self.warehouse.read_partitions(self.table, values)
        updated_df = self.warehouse.conform(
            self.table, rewrite(existing_df.select(self.table.column_names))
        )
        updated_df.write.mode("overwrite").parquet(self._staging)
        manifest = json.dumps({"step": step, "partitions": list(values)})
        self.warehouse.files.write_text(self._manifest, manifest)
        self._publish_staged(step, values)
        return True

    def finish_interrupted_step(self) -> None:
        """Recover a step whose rows were staged but not fully published to the table."""
        fs = self.warehouse.files
        if fs.exists(self._manifest):
            manifest = json.loads(fs.read_text(self._manifest))
            if not self.steps.is_done(manifest["step"]):
                self._publish_staged(manifest["step"], manifest["partitions"])

    def _publish_staged(self, step: str, values: Sequence[str | None]) -> None:
        staged_df = self.warehouse.spark.read.schema(self.table.schema).parquet(
            self._staging
        )
        self.warehouse.replace_partitions(self.table, staged_df)
        for value in set(values).difference(self.partitions_of(staged_df)):
            # Dynamic partition overwrite skips partitions with no rows left, so clear them here.
            partition_dir = partition_folder(self._partition, value)
            path = f"{self.warehouse.location(self.table)}/{partition_dir}"
            empty_df = staged_df.drop(self._partition).limit(0)
            empty_df.write.save(path, self.warehouse.file_format, mode="overwrite")
        self.steps.mark_done(step)
