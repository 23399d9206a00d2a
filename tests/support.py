"""Helpers for building small test inputs and comparing results against reference SQL."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartlake import Table, Warehouse
from cartlake.jobs import Job, equivalent_sql

NOON = datetime(2025, 2, 10, 12, tzinfo=UTC)

_offset_counter = count(10_000)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``NOON``."""
    return NOON + timedelta(**offset)


def event(
    time: datetime | None = NOON, late: timedelta = timedelta(), **columns: object
) -> dict:
    """Build a bronze event with event time ``time`` and ingestion delay ``late``."""
    return {
        "event_id": f"evt_{next(_offset_counter)}",
        "user_id": "1",
        "event_type": "view",
        "product_id": "1",
        "event_timestamp": time,
        "session_id": "s1",
        "ingestion_timestamp": (time or NOON) + late,
        **columns,
    }


def make_message(
    topic: str, payload: str | None, broker_timestamp: datetime = NOON
) -> dict:
    return {
        "topic": topic,
        "partition_no": 0,
        "offset_no": next(_offset_counter),
        "payload": payload,
        "broker_timestamp": broker_timestamp,
    }


def make_event_message(
    time: datetime = NOON,
    late: timedelta = timedelta(),
    topic: str = "user-events",
    **fields: object,
) -> dict:
    """Build a topic message with a JSON event payload."""
    payload = {
        "event_id": f"evt_{next(_offset_counter)}",
        "user_id": "1",
        "session_id": "s1",
        "event_timestamp": f"{time:%Y-%m-%d %H:%M:%S}",
        **fields,
    }
    return make_message(topic, json.dumps(payload), time + late)


def make_customer_change(
    seq: int, day: int, change_type: str = "update", **columns: object
) -> dict:
    """Build a customer CDC record, changed and published ``day`` days after ``NOON``."""
    return {
        "change_seq": seq,
        "customer_id": "1",
        "change_type": change_type,
        "changed_at": at(days=day),
        "published_at": at(days=day),
        **columns,
    }


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def deliver(base_dir: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Append the rows as one Parquet file to a table under ``base_dir``."""
    (base_dir / table.name).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows),
        base_dir / table.name / f"{next(_offset_counter)}.parquet",
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, selecting only ``columns`` if given."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a list, preserving row order."""
    return df.select(column).toArrow()[column].to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After ``collect``, this includes the final AQE plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_data_files(base_dir: Path) -> set[Path]:
    return set(base_dir.rglob("*.parquet"))


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def delete_last_checkpoint_commits(warehouse: Warehouse) -> None:
    """Simulate each stream crashing just before committing its last micro-batch."""
    for commits_dir in to_local_path(warehouse.state_path("checkpoints", "")).glob(
        "*/commits"
    ):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stopped_at(owner: type, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Inject and expect a crash just before a ``method`` call whose arguments satisfy ``when``."""
    original = getattr(owner, method)

    def maybe_crash(self, *args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, maybe_crash)
        yield


def assert_matches_sql(
    df: DataFrame, job: Job, base_dir: Path, suffix: str = ""
) -> None:
    """Assert that ``df`` matches the job's SQL over ``base_dir`` on the query's output columns."""
    expected = run_sql(equivalent_sql(job, suffix), base_dir)
    assert_same_table(df.select(expected.column_names).toArrow(), expected)


def run_sql(query: str, base_dir: Path | str) -> pa.Table:
    """Run SQL in DuckDB with each table in ``base_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(base_dir).iterdir():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and small floating-point differences."""
    assert _types(actual) == _types(expected), f"{_types(actual)} != {_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def _types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, "list" if pa.types.is_list(column.type) else str(column.type))
        for column in table.schema
    ]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        values = (
            float(f"{value:.8g}") if isinstance(value, float) else value
            for value in row
        )
        return [(value is not None, value) for value in values]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
