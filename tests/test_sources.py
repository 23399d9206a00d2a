"""Tests for reading and writing tables."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cartlake import Table, TableFolder, Warehouse
from cartlake.sources import scratch
from cartlake.sources.catalog import Database
from cartlake.sources.folder import FORMAT_SETTING
from cartlake.sources.inputs import TOPIC_MESSAGES
from cartlake.sources.local_rows import create_local_df
from cartlake.sources.steps import StepLog
from cartlake.sources.table import BATCH_ID
from cartlake.sources.topics import kafka_topics
from cartlake.sources.upsert import UpdatableTable
from tests.support import (
    NOON,
    list_data_files,
    to_local_path,
    stopped_at,
    collect_sorted_tuples,
)

MONDAY = date(2025, 2, 10)
TUESDAY = date(2025, 2, 11)
SCHEMA = "day date, name string, amount bigint"
UNPARTITIONED_TABLE = Table("plain", "silver", SCHEMA, stamp="processed_at")
PARTITIONED_TABLE = Table(
    "by_day", "silver", SCHEMA, partition_by=("day",), key=("day", "name")
)
STREAMING_TABLE = Table("streamed", "bronze", SCHEMA, partition_by=("day", BATCH_ID))


def make_amounts_df(warehouse, *rows):
    return create_local_df(warehouse.spark, rows, SCHEMA)


def upsert_amounts(warehouse, step, *rows):
    """Upsert rows by summing amounts per key, which would double-count if applied twice."""

    def sum_amounts(df):
        return df.groupBy("day", "name").agg(F.sum("amount").alias("amount"))

    return UpdatableTable(warehouse, PARTITIONED_TABLE).upsert(
        step, make_amounts_df(warehouse, *rows), sum_amounts
    )


def test_write_matches_columns_by_name_and_adds_run_timestamp(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), run_time=NOON)
    reordered_df = create_local_df(
        spark, [(5, "a", MONDAY)], "amount int, name string, day date"
    )
    warehouse.overwrite(UNPARTITIONED_TABLE, reordered_df)
    assert collect_sorted_tuples(warehouse.read(UNPARTITIONED_TABLE)) == [
        (MONDAY, "a", 5, NOON)
    ]


@pytest.mark.parametrize(
    "columns", ["day date, name string", "day date, name string, amount date"]
)
def test_schema_mismatch_fails_write_and_leaves_table_unchanged(warehouse, columns):
    warehouse.overwrite(
        UNPARTITIONED_TABLE, make_amounts_df(warehouse, (MONDAY, "a", 1))
    )
    with pytest.raises(AnalysisException):
        warehouse.overwrite(
            UNPARTITIONED_TABLE, create_local_df(warehouse.spark, [], columns)
        )
    assert collect_sorted_tuples(warehouse.contents(UNPARTITIONED_TABLE)) == [
        (MONDAY, "a", 1)
    ]


def test_append_batch_is_idempotent(warehouse):
    for batch_id in (0, 1, 1):
        warehouse.append_batch(
            STREAMING_TABLE,
            make_amounts_df(warehouse, (MONDAY, "a", batch_id)),
            batch_id,
        )
    assert collect_sorted_tuples(warehouse.contents(STREAMING_TABLE), "amount") == [
        (0,),
        (1,),
    ]


def test_read_partitions_lists_only_requested_partitions(warehouse):
    rows = [(None, "a", 1), (MONDAY, "b", 2), (TUESDAY, "c", 3)]
    warehouse.overwrite(PARTITIONED_TABLE, make_amounts_df(warehouse, *rows))
    selected_df = warehouse.read_partitions(
        PARTITIONED_TABLE, [None, MONDAY, date(2030, 1, 1)]
    )
    assert collect_sorted_tuples(selected_df) == rows[:2]
    assert len(selected_df.inputFiles()) == 2
    assert warehouse.read_partitions(PARTITIONED_TABLE, []).isEmpty()


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(warehouse):
    upsert_amounts(
        warehouse, "first", (MONDAY, "a", 1), (TUESDAY, None, 1), (None, "a", 1)
    )
    monday_partition = (
        to_local_path(warehouse.location(PARTITIONED_TABLE)) / f"day={MONDAY}"
    )
    files_before = list_data_files(monday_partition)
    updates = [(TUESDAY, None, 2), (None, "a", 4)]
    assert upsert_amounts(warehouse, "second", *updates)
    assert not upsert_amounts(warehouse, "second", *updates)
    stored_rows = collect_sorted_tuples(warehouse.contents(PARTITIONED_TABLE))
    assert stored_rows == [(None, "a", 5), (MONDAY, "a", 1), (TUESDAY, None, 3)]
    assert list_data_files(monday_partition) == files_before


@pytest.mark.parametrize(
    "moment", [(Warehouse, "replace_partitions"), (StepLog, "mark_done")]
)
def test_interrupted_upsert_is_applied_exactly_once_after_retry(warehouse, moment):
    upsert_amounts(warehouse, "first", (MONDAY, "a", 1))
    with stopped_at(*moment, when=lambda *_: True):
        upsert_amounts(warehouse, "second", (MONDAY, "a", 10))
    upsert_amounts(warehouse, "second", (MONDAY, "a", 10))
    assert collect_sorted_tuples(warehouse.contents(PARTITIONED_TABLE)) == [
        (MONDAY, "a", 11)
    ]


def test_upsert_can_delete_last_row_of_partition(warehouse):
    upsert_amounts(warehouse, "first", (MONDAY, "a", 1), (TUESDAY, "a", 1))
    deletes_df = make_amounts_df(warehouse, (MONDAY, "a", None))
    UpdatableTable(warehouse, PARTITIONED_TABLE).upsert(
        "delete", deletes_df, lambda df: df.limit(0)
    )
    assert collect_sorted_tuples(warehouse.contents(PARTITIONED_TABLE)) == [
        (TUESDAY, "a", 1)
    ]


def test_step_log_rejects_path_traversal_in_step_name(warehouse):
    with pytest.raises(ValueError, match="step name"):
        StepLog(warehouse, "loads").mark_done("../elsewhere")


def test_warehouse_supports_orc_format(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(FORMAT_SETTING, "orc")
    database = Database(Warehouse(session, str(tmp_path)))
    database.create()
    database.create_table(PARTITIONED_TABLE)
    upsert_amounts(database.warehouse, "first", (MONDAY, "a", 1))
    database.refresh(PARTITIONED_TABLE)
    assert collect_sorted_tuples(
        database.read(PARTITIONED_TABLE), *PARTITIONED_TABLE.column_names
    ) == [(MONDAY, "a", 1)]
    assert [
        path.suffix for path in (tmp_path / PARTITIONED_TABLE.name).glob("*/part-*")
    ] == [".orc"]


def test_source_format_is_inferred_from_file_extension(warehouse, source):
    make_amounts_df(warehouse, (MONDAY, "a", 1)).write.orc(str(source / "plain.orc"))
    source_df = TableFolder(warehouse.spark, str(source)).read(
        UNPARTITIONED_TABLE.without_layout()
    )
    assert collect_sorted_tuples(source_df) == [(MONDAY, "a", 1)]


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = to_local_path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        to_local_path(file).is_relative_to(shared_dir) for file in files
    )


def test_cluster_without_shared_directory_raises_error(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.cartlake.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        Warehouse(spark)


def test_kafka_records_are_converted_to_topic_messages(spark):
    kafka_df = create_local_df(
        spark,
        [(b"7", '{"title": "é"}'.encode(), "products", 2, 99, NOON)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    mock_spark = Mock()
    mock_spark.readStream.load.return_value = kafka_df
    # Dummy broker address for this test.
    messages_df = kafka_topics(mock_spark, "broker:9092", failOnDataLoss="false")(
        ["products", "posts"]
    )
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "products,posts",
        "failOnDataLoss": "false",
    }
    assert messages_df.schema == TOPIC_MESSAGES.schema
    assert collect_sorted_tuples(messages_df) == [
        ("products", 2, 99, "7", '{"title": "é"}', NOON)
    ]
