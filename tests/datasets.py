"""Generate dirty and empty versions of all input tables for robustness tests."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from cartlake.sources import inputs

TABLES = (
    *inputs.BRONZE_TABLES,
    inputs.TOPIC_MESSAGES,
    inputs.CUSTOMER_CHANGES,
    inputs.REPLAY_REQUESTS,
    inputs.QUALITY_LINEAGE,
)

# Short date ranges around the jobs' cutoff dates. Using few days keeps the partition count low.
ARRIVAL_DAYS = [
    *(date(2024, month, day) for month, day in [(11, 30), (12, 1), (12, 31)]),
    *(date(2025, 1, day) for day in (1, 29, 30)),
    *(date(2025, 2, day) for day in (19, 24, 25, 28)),
]
NON_NULL_COLUMNS = {
    *("ingestion_timestamp", "topic", "partition_no", "offset_no", "broker_timestamp"),
    *("change_seq", "change_type", "changed_at", "published_at"),
    *(
        "trigger_batch_id",
        "trigger_timestamp",
        "reason",
        "dataset",
        "operation",
        "platform",
    ),
}
NULL_FRACTION = 0.08
HOT_KEY_FRACTION = 1 / 3
DUPLICATE_FRACTION = 0.2
FILES_PER_TABLE = 3


def write_dirty_tables(source_dir: Path, target_dir: Path) -> Path:
    """Write shuffled table copies with injected nulls, duplicates and a hot key per key column."""
    rng = np.random.default_rng(seed=1)
    for table in TABLES:
        rows = _assign_arrival_days(pq.read_table(source_dir / f"{table.name}.parquet"))
        if table is inputs.CUSTOMER_CHANGES:
            # Duplicate change records must be identical, so deduplicate before corrupting values.
            rows = rows.take(np.unique(rows["change_seq"], return_index=True)[1])
        for column_index, column in enumerate(rows.column_names):
            values = rows[column]
            if column.endswith("_id") or column in ("email", "api_source"):
                values = _replace(values, values.drop_null()[0], HOT_KEY_FRACTION, rng)
            if column not in NON_NULL_COLUMNS and (table, column) != (
                inputs.CUSTOMER_CHANGES,
                "customer_id",
            ):
                values = _replace(
                    values, pa.scalar(None, values.type), NULL_FRACTION, rng
                )
            rows = rows.set_column(column_index, column, values)
        num_duplicates = (
            0 if table is inputs.TOPIC_MESSAGES else int(DUPLICATE_FRACTION * len(rows))
        )
        row_indices = np.concatenate(
            [np.arange(len(rows)), rng.choice(len(rows), num_duplicates)]
        )
        (target_dir / table.name).mkdir()
        for file_index, chunk in enumerate(
            np.array_split(rng.permutation(row_indices), FILES_PER_TABLE)
        ):
            pq.write_table(
                rows.take(chunk), target_dir / table.name / f"{file_index}.parquet"
            )
    return target_dir


def write_empty_tables(source_dir: Path, target_dir: Path) -> Path:
    for table in TABLES:
        filename = f"{table.name}.parquet"
        pq.write_table(
            pq.read_table(source_dir / filename).slice(0, 0), target_dir / filename
        )
    return target_dir


def _assign_arrival_days(rows: pa.Table) -> pa.Table:
    for column in ("ingestion_timestamp", "recorded_at"):
        if column in rows.column_names:
            return rows.filter(
                pc.is_in(rows[column].cast(pa.date32()), pa.array(ARRIVAL_DAYS))
            )
    return rows


def _replace(
    values: pa.ChunkedArray,
    replacement: pa.Scalar,
    fraction: float,
    rng: np.random.Generator,
) -> pa.ChunkedArray:
    return pc.if_else(rng.random(len(values)) < fraction, replacement, values)
