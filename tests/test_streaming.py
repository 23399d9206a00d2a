"""Streaming results are independent of micro-batch boundaries and restarts."""

import random
from datetime import timedelta
from itertools import batched

import pytest

from cartlake import Warehouse, late, streaming
from cartlake.sources.inputs import (
    API_LOGS,
    INGESTION_TIME_COLUMN,
    CUSTOMER_CHANGES,
    USER_EVENTS,
)
from cartlake.sources.warehouse import BUCKETS_SETTING
from cartlake.streaming.sessions import STREAM_SESSIONS, update_sessions
from cartlake.streaming.upserts import upsert_batch
from cartlake.streaming.user_totals import USER_TOTALS, add_up_users
from tests.support import (
    NOON,
    at,
    make_customer_change,
    list_data_files,
    deliver,
    event,
    make_df,
    collect_sorted_tuples,
)

ROWS, DELIVERIES = 600, 3


def generate_week_of_events() -> dict:
    """Generate user events, matching API logs and customer changes, keyed by input.

    Events cover a few users, include many late, duplicate and future-dated records,
    and are sorted by ingestion time.
    """
    rng = random.Random(5)
    delays = [timedelta(hours=hours) for hours in (-3, 0, 0, 0, 1, 20, 47, 48, 49)]
    events = [event(at(days=400), late=timedelta(days=-400))]
    while len(events) < ROWS:
        original = event(
            at(minutes=15 * rng.randrange(6 * 24 * 4)),
            rng.choice(delays),
            user_id=rng.choice(["1", "1", "1", "2", None]),
            product_id=rng.choice(["1", "1", "1", str(rng.randrange(40)), None]),
            event_type=rng.choice(["view", "view", "purchase"]),
            event_value=rng.choice([None, 2.5]),
        )
        duplicate = original | {
            INGESTION_TIME_COLUMN: original[INGESTION_TIME_COLUMN]
            + rng.choice(delays[1:])
        }
        events += [original, duplicate] if rng.random() < 0.3 else [original]
    events = sorted(events[:ROWS], key=lambda row: row[INGESTION_TIME_COLUMN])
    logs = [
        {
            "api_source": row["user_id"],
            "success_flag": rng.choice([True, False, None]),
            "response_time_ms": rng.randrange(900),
            "call_timestamp": row["event_timestamp"],
            INGESTION_TIME_COLUMN: row[INGESTION_TIME_COLUMN],
        }
        for row in events
    ]
    changes = [
        make_customer_change(
            seq, 0, rng.choice(["update", "delete"]), customer_id=str(seq % 90)
        )
        for seq in rng.sample(range(ROWS), ROWS)
    ]
    return {USER_EVENTS: events, API_LOGS: logs, CUSTOMER_CHANGES: changes}


def test_user_totals_handle_out_of_order_events(spark, source, warehouse):
    for day_offsets in ((2,), (0, 1)):
        deliver(
            source,
            USER_EVENTS,
            [event(at(days=day), product_id=str(day % 2)) for day in day_offsets],
        )
        totals_df = streaming.stream_user_behavior_upsert(
            spark, str(source), warehouse.root
        )
    assert collect_sorted_tuples(totals_df) == [
        ("1", 3, 2, at(days=2).date(), "new", at(days=2))
    ]


def test_late_event_merges_sessions_and_expired_sessions_close(spark, warehouse):
    batches = [
        [event(), event(at(minutes=60)), event(at(minutes=90, microseconds=1))],
        [event(at(minutes=30), late=timedelta(hours=48), event_type="purchase")],
        [event(at(days=3))],
    ]
    for batch_id, events in enumerate(batches):
        update_sessions(warehouse, make_df(spark, USER_EVENTS, events), batch_id)
    columns = (
        "start_time",
        "duration_minutes",
        "event_count",
        "converted",
        "closed_in_batch",
    )
    assert collect_sorted_tuples(warehouse.read(STREAM_SESSIONS), *columns) == [
        (NOON, 60, 3, True, 2),
        (at(minutes=90, microseconds=1), 0, 1, False, 2),
        (at(days=3), 0, 1, False, None),
    ]


def test_upsert_applies_each_batch_once_and_rewrites_only_affected_bucket(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "20")
    warehouse = Warehouse(session, str(tmp_path))

    def upsert_one_event_per_user(batch_id, user_ids):
        rows = [{"user_id": str(user_id), "total_events": 1} for user_id in user_ids]
        batch_df = make_df(session, USER_TOTALS.without_layout(), rows)
        upsert_batch(warehouse, USER_TOTALS, add_up_users, batch_df, batch_id)
        return warehouse.read(USER_TOTALS).filter("user_id = '1'").first().total_events

    upsert_one_event_per_user(0, range(400))
    files_before = list_data_files(tmp_path / USER_TOTALS.name)
    session.conf.set(BUCKETS_SETTING, "3")
    assert [upsert_one_event_per_user(batch_id, [1]) for batch_id in (1, 1, 2)] == [
        2,
        2,
        3,
    ]
    assert (
        len(files_before),
        len(files_before - list_data_files(tmp_path / USER_TOTALS.name)),
    ) == (20, 1)
    assert warehouse.read(USER_TOTALS).count() == 400
