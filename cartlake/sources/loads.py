"""Split historical data into incremental loads by arrival month."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.times import format_month
from cartlake.sources.steps import StepLog
from cartlake.sources.table import partition_folder, partition_values
from cartlake.sources.warehouse import Warehouse

_MONTH_COLUMN = "load_month"

type ApplyLoad = Callable[[Warehouse, str, DataFrame], object]


def load_by_month(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    arrival_col: str,
    apply_load: ApplyLoad,
) -> None:
    """Call ``apply_load`` for each month of ``arrival_col``, oldest first.

    A month's first load ID is ``yyyy-MM``. Rows added to it later are loaded as ``yyyy-MM.2`` and
    so on, so each row is loaded exactly once. To detect those rows, loads are staged under
    ``name``; all new loads are written in one pass. ``apply_load`` must be idempotent, since the
    last load may be retried.
    """
    fs = warehouse.files
    staging_dir = warehouse.state_path("loads", name)
    _stage_new_loads(
        warehouse, staging_dir, df.withColumn(_MONTH_COLUMN, format_month(arrival_col))
    )
    step_log = StepLog(warehouse, f"{name}_loads")
    load_counts = Counter()
    for batch_dir in _list_staged_batches(warehouse, staging_dir):
        for month in partition_values(fs.children(batch_dir)):
            load_counts[month] += 1
            load_id = (
                month if load_counts[month] == 1 else f"{month}.{load_counts[month]}"
            )
            if not step_log.is_done(load_id):
                path = f"{batch_dir}/{partition_folder(_MONTH_COLUMN, month)}"
                apply_load(
                    warehouse,
                    load_id,
                    warehouse.spark.read.schema(df.schema).parquet(path),
                )
                step_log.mark_done(load_id)


def get_load_month(load_id: str) -> str:
    """Return the ``yyyy-MM`` month of a load ID, without any sequence suffix."""
    return load_id.partition(".")[0]


def _stage_new_loads(warehouse: Warehouse, staging_dir: str, df: DataFrame) -> None:
    if batch_dirs := _list_staged_batches(warehouse, staging_dir):
        reader = warehouse.spark.read.schema(df.schema).option("basePath", staging_dir)
        staged_df = reader.parquet(*batch_dirs).select(df.columns)
        counts, staged_counts = (
            dict(frame.groupBy(_MONTH_COLUMN).count().collect())
            for frame in (df, staged_df)
        )
        new_months = counts.keys() - staged_counts.keys()
        changed_months = [
            month
            for month in counts.keys() - new_months
            if counts[month] != staged_counts[month]
        ]
        if not new_months and not changed_months:
            return
        in_changed_month = F.col(_MONTH_COLUMN).isin(changed_months)
        added_df = df.filter(in_changed_month).exceptAll(
            staged_df.filter(in_changed_month)
        )
        df = df.filter(F.col(_MONTH_COLUMN).isin(list(new_months))).union(added_df)
    writer = df.write.partitionBy(_MONTH_COLUMN).option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").parquet(f"{staging_dir}/cut={len(batch_dirs):09}")


def _list_staged_batches(warehouse: Warehouse, staging_dir: str) -> list[str]:
    batch_dirs = (
        f"{staging_dir}/{name}" for name in warehouse.files.children(staging_dir)
    )
    return [path for path in batch_dirs if warehouse.files.exists(f"{path}/_SUCCESS")]
