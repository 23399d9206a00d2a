"""Tests for ingesting topic messages and file batches into the bronze layer."""

from unittest.mock import patch

import pytest
from cartlake.ingest.bulk_load import FILE_OPTIONS, LOAD_LOG, BulkLoader, FileBatch
from cartlake.ingest.topic_audit import profile_fields, find_offset_gaps
from cartlake.session import SPARK_ERRORS
from cartlake.sources.inputs import TOPIC_MESSAGES, USER_POSTS, USER_SESSIONS
from cartlake.sources.steps import StepLog
from tests.support import (
    at,
    deliver,
    make_df,
    make_message,
    stopped_at,
    collect_sorted_tuples,
)

# Synthetic titles that often fail to round-trip through text formats.
TITLES = [
    None,
    "",
    "  padded ",
    'a "quote", a comma',
    "back\\slash",
    "two\nlines\r\n",
    "é́😀",
]
POSTS = [
    {"title": title, "ingestion_timestamp": at(microseconds=123)} for title in TITLES
]


def test_offset_gaps_are_found_within_and_across_blocks(spark):
    offsets = [2, 3, 4, 6, 7, 8, 30, 31, 33]
    messages = [
        make_message("products", None) | {"offset_no": offset} for offset in offsets
    ]
    gaps_df = find_offset_gaps(make_df(spark, TOPIC_MESSAGES, messages), block_size=4)
    assert collect_sorted_tuples(gaps_df) == [("products", 0, 2, 33, 9, 3, 21, 23)]


def test_profile_fields_deduplicates_keys_and_counts_empty_objects(spark):
    payloads = [
        '{"a": 1, "a": "1", "b": {"c": 1}}',
        '{"a": null}',
        '{"a": 1e30}',
        "{}",
        "[1]",
    ]
    messages_df = make_df(
        spark,
        TOPIC_MESSAGES,
        [make_message("products", payload) for payload in payloads],
    )
    assert collect_sorted_tuples(
        profile_fields(messages_df), "field_name", "json_type", "share"
    ) == [
        ("a", "null", 0.25),
        ("a", "number", 0.25),
        ("a", "string", 0.25),
        ("b", "object", 0.25),
    ]


@pytest.mark.parametrize("file_format", FILE_OPTIONS)
def test_bulk_load_is_lossless_and_idempotent_after_crash(
    spark, source, warehouse, file_format
):
    posts_df = make_df(spark, USER_POSTS, POSTS * 2)
    batch = FileBatch("2025-02", str(source / "files"), file_format)
    posts_df.write.save(batch.folder, file_format, **FILE_OPTIONS[file_format])
    loader = BulkLoader(warehouse, USER_POSTS)
    with stopped_at(StepLog, "mark_done", when=lambda _: True):
        loader.load(batch)
    assert loader.load(batch)
    assert not loader.load(batch)
    assert collect_sorted_tuples(
        loader.read(), *posts_df.columns
    ) == collect_sorted_tuples(posts_df)
    log_rows = collect_sorted_tuples(
        warehouse.contents(LOAD_LOG), "load_id", "source_folder", "row_count"
    )
    assert log_rows == [("2025-02", batch.folder, 2 * len(POSTS))]


def test_batch_with_malformed_row_fails_and_loads_after_correction(source, warehouse):
    loader = BulkLoader(warehouse, USER_POSTS)
    batch = FileBatch("first", str(source))
    (source / "posts.json").write_text('{"post_id": 1}\n{"post_id": "two"}\n')
    with pytest.raises(SPARK_ERRORS):
        loader.load(batch)
    (source / "posts.json").write_text('{"post_id": 1}\n{"post_id": 2}\n')
    assert loader.load(batch)
    assert collect_sorted_tuples(loader.read(), "post_id") == [(1,), (2,)]


@pytest.mark.parametrize(
    "table", [USER_POSTS, USER_SESSIONS], ids=lambda table: table.name
)
def test_row_count_scans_only_files_from_current_load(source, warehouse, table):
    (source / "rows.json").write_text('{"ingestion_timestamp": "2025-02-10T09:00:00"}')
    loader = BulkLoader(warehouse, table)
    with patch.object(
        warehouse, "replace_partitions", wraps=warehouse.replace_partitions
    ) as spy:
        for load_id in ("first", "second"):
            loader.load(FileBatch(load_id, str(source)))
    first_files, second_files = (
        call.args[1].inputFiles() for call in spy.call_args_list
    )
    assert len(first_files) == len(second_files) == 1 and first_files != second_files
    assert collect_sorted_tuples(warehouse.contents(LOAD_LOG), "row_count") == [
        (1,),
        (1,),
    ]


def test_load_log_counts_duplicates_null_timestamps_and_empty_batches(
    source, warehouse
):
    timestamped_row = '{"post_id": 1, "ingestion_timestamp": "2025-02-10T09:00:00"}\n'
    file_contents = {
        "empty": "",
        "mixed": timestamped_row * 2 + "{}\n",
        "undated": "{}\n" * 2,
        "void": "",
    }
    for load_id, text in file_contents.items():
        (source / "posts.json").write_text(text)
        assert BulkLoader(warehouse, USER_POSTS).load(FileBatch(load_id, str(source)))
    row_counts = dict(
        collect_sorted_tuples(warehouse.contents(LOAD_LOG), "load_id", "row_count")
    )
    assert row_counts == {"empty": 0, "mixed": 3, "undated": 2, "void": 0}
