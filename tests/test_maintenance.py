"""Tests that table maintenance never loses or duplicates rows."""

from datetime import UTC, date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from cartlake.maintenance import partitioned_bronze_tables, table_retention
from cartlake.maintenance.conversion import convert_files
from cartlake.maintenance.evolution import EvolvingTable, SchemaError
from cartlake.maintenance.partitioning import PRODUCTS_BY_CATEGORY, read_category
from cartlake.maintenance.retention import (
    EVENT_ARCHIVE,
    USER_MONTHS,
    expire_partitions,
    retention_cutoff,
)
from cartlake.sources.catalog import Database
from cartlake.sources.files import HadoopFileSystem
from cartlake.sources.inputs import (
    INGESTION_TIME_COLUMN,
    PRODUCTS,
    USER_EVENTS,
    USER_SESSIONS,
)
from cartlake.sources.local_rows import create_local_df
from tests.support import (
    NOON,
    at,
    list_data_files,
    deliver,
    event,
    make_df,
    to_local_path,
    stopped_at,
    collect_sorted_tuples,
)

DAYS = [NOON.date(), at(days=1).date()]


def crash_at_rename(rename_index):
    rename_counter = count()
    return stopped_at(
        HadoopFileSystem, "move", when=lambda *_: next(rename_counter) == rename_index
    )


def test_retention_cutoff_per_layer():
    cutoffs = [
        retention_cutoff(layer, date(2025, 3, 1))
        for layer in ("bronze", "silver", "gold")
    ]
    assert cutoffs == [date(2024, 12, 1), date(2023, 3, 1), date(2018, 3, 1)]
    assert retention_cutoff("silver", date(2024, 2, 29)) == date(2022, 2, 28)


def test_retention_permanently_drops_only_expired_partitions(spark, source, warehouse):
    expired_ts = datetime(2024, 11, 30, 23, 59, tzinfo=UTC)
    retained_ts = datetime(2024, 12, 1, tzinfo=UTC)
    deliver(source, USER_EVENTS, map(event, (expired_ts, retained_ts, NOON)))
    for _ in range(2):
        report_df = table_retention(spark, str(source), warehouse.root).filter(
            "layer = 'bronze'"
        )
        assert collect_sorted_tuples(report_df, "rows_before", "rows_after") == [
            (1, 0),
            (1, 1),
            (1, 1),
        ]
    database = Database(warehouse)
    database.refresh(EVENT_ARCHIVE)
    assert (
        database.read(EVENT_ARCHIVE).count()
        == warehouse.read(EVENT_ARCHIVE).count()
        == 2
    )

    table_dir = to_local_path(warehouse.location(EVENT_ARCHIVE))
    retained_files = list_data_files(table_dir / f"ingested_on={NOON.date()}")
    assert expire_partitions(warehouse, EVENT_ARCHIVE, date(2025, 3, 1)) == []
    expired_next_day = expire_partitions(warehouse, EVENT_ARCHIVE, date(2025, 3, 2))
    assert expired_next_day == [f"ingested_on={retained_ts.date()}"]
    assert list_data_files(table_dir) == retained_files


def test_gold_uses_zstd_and_bronze_uses_snappy_compression(spark, warehouse):
    for table, codec in {EVENT_ARCHIVE: "SNAPPY", USER_MONTHS: "ZSTD"}.items():
        warehouse.overwrite(table, make_df(spark, table, [{"user_id": "1"}]))
        (path,) = list_data_files(to_local_path(warehouse.location(table)))
        assert pq.read_metadata(path).row_group(0).column(0).compression == codec


def test_read_category_matches_exactly_and_prunes_other_partitions(
    spark, source, warehouse
):
    categories = [None, "", "Toys", "toys", " Toys", "a/b=c%", "é" * 400]
    deliver(
        source,
        PRODUCTS,
        [
            {"category": name, INGESTION_TIME_COLUMN: NOON}
            for name in [*categories, "Junk"]
        ],
    )
    deliver(source, USER_SESSIONS, [])
    deliver(source, USER_EVENTS, [])
    for _ in range(2):
        partitioned_bronze_tables(spark, str(source), warehouse.root)
    database = Database(warehouse.section("partitioned"))
    table_dir = to_local_path(database.warehouse.location(PRODUCTS_BY_CATEGORY))
    (pruned_file,) = table_dir.glob("*Junk*/*.parquet")
    # Corrupt this partition so that the reads fail unless it is pruned.
    pruned_file.write_text("no table")
    for name in categories:
        assert collect_sorted_tuples(read_category(database, name), "category") == [
            (name,)
        ]


def test_failed_conversion_does_not_block_other_tables(source, warehouse):
    deliver(source, USER_EVENTS, [event()] * 2)
    patterns = {
        "absent": f"{source}/nothing/*.parquet",
        "events": f"{source}/*/*.parquet",
    }
    for _ in range(2):
        failed, converted = collect_sorted_tuples(
            convert_files(Database(warehouse), patterns)
        )
    assert "PATH_NOT_FOUND" in failed[-1]
    assert converted == ("events", 2, 2, 8, 1, NOON, None)


def test_schema_evolution_reads_existing_rows_without_rewriting_files(spark, warehouse):
    table = EvolvingTable(warehouse, "notes")
    table.create("id int, title string, tag string")
    table.append(
        create_local_df(
            spark, [(1, "old", "dropped")], "id int, title string, tag string"
        )
    )
    old_files = list_data_files(to_local_path(warehouse.root))
    table.alter(rename={"title": "name"}, widen={"id": "bigint"}, drop=["tag"])
    table.alter(add="tag string")
    table.append(
        create_local_df(
            spark, [("kept", "new", 2**40)], "tag string, name string, id bigint"
        )
    )
    assert collect_sorted_tuples(table.read()) == [
        (1, "old", None),
        (2**40, "new", "kept"),
    ]
    assert old_files < list_data_files(to_local_path(warehouse.root))


@pytest.mark.parametrize(
    "change",
    [
        {"widen": {"id": "int"}},
        {"widen": {"title": "bigint"}},
        {"rename": {"title": "ID"}},
        {"drop": ["absent"]},
    ],
)
def test_alter_rejects_invalid_schema_changes(warehouse, change):
    table = EvolvingTable(warehouse, "notes")
    table.create("id bigint, title string")
    with pytest.raises(SchemaError):
        table.alter(**change)
    assert table.read().dtypes == [("id", "bigint"), ("title", "string")]


def test_append_rejects_type_mismatch(spark, warehouse):
    table = EvolvingTable(warehouse, "notes")
    table.create("id int")
    with pytest.raises(SchemaError):
        table.append(spark.range(1))
