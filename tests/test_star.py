"""Tests for star schema dimension and fact tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from cartlake import Warehouse
from cartlake.sources.inputs import CUSTOMER_CHANGES, PRODUCTS, USER_EVENTS
from cartlake.star import customer_merge, customers
from cartlake.star.customer_merge import (
    LOADED_CHANGES,
    MERGE_LOG,
    MERGED_CUSTOMERS,
    merge_customer_load,
)
from cartlake.star.customers import (
    DIM_CUSTOMER,
    customer_history,
    rebuild_customer_dimension,
    validate_history,
)
from cartlake.star.dates import build_date_dimension
from cartlake.star.facts import (
    FACT_CUSTOMER_ACTIVITY,
    build_customer_activity_fact,
    fact_customer_activity,
)
from cartlake.star.products import build_product_dimension
from tests.support import (
    NOON,
    at,
    make_customer_change,
    list_data_files,
    deliver,
    event,
    make_df,
    to_local_path,
    get_physical_plan,
    stopped_at,
    collect_sorted_tuples,
)

CUSTOMER_LIFECYCLE_CHANGES = [
    make_customer_change(1, 0, "insert", segment="draft"),
    make_customer_change(2, 0, segment="basic"),
    make_customer_change(3, 1, segment="basic"),
    make_customer_change(4, 2, segment="premium"),
    make_customer_change(5, 4, "delete"),
    make_customer_change(6, 6, "insert", segment="premium"),
]


def day(offset: int) -> date:
    return at(days=offset).date()


@pytest.fixture
def colliding_keys(monkeypatch):
    """Give all versions the same key to simulate rare hash collisions among billions of rows."""

    def build_colliding_history(changes_df):
        return customer_history(changes_df).withColumn(
            "customer_key", F.lit(7).cast("bigint")
        )

    monkeypatch.setattr(customers, "customer_history", build_colliding_history)
    monkeypatch.setattr(customer_merge, "customer_history", build_colliding_history)


def test_scd2_history_skips_noop_updates_and_resumes_after_delete(spark):
    history_df = customer_history(
        make_df(spark, CUSTOMER_CHANGES, CUSTOMER_LIFECYCLE_CHANGES * 2)
    )
    assert collect_sorted_tuples(
        history_df, "version", "segment", "effective_date", "expiry_date", "is_current"
    ) == [
        (1, "basic", day(0), day(2), False),
        (2, "premium", day(2), day(4), False),
        (3, "premium", day(6), None, True),
    ]


@pytest.mark.usefixtures("colliding_keys")
def test_surrogate_keys_are_unique_and_deterministic_despite_hash_collisions(
    spark, warehouse
):
    changes_df = make_df(spark, CUSTOMER_CHANGES, CUSTOMER_LIFECYCLE_CHANGES)
    version_by_key = dict(
        collect_sorted_tuples(
            rebuild_customer_dimension(changes_df, warehouse), "customer_key", "version"
        )
    )
    assert sorted(version_by_key.values()) == [1, 2, 3]
    rerun_df = rebuild_customer_dimension(changes_df, warehouse)
    assert (
        dict(collect_sorted_tuples(rerun_df, "customer_key", "version"))
        == version_by_key
    )


def test_overlapping_versions_fail_validation(spark):
    versions = [
        {"customer_id": "1", "effective_date": day(n), "is_current": True}
        for n in (0, 1)
    ]
    with pytest.raises(ValueError, match="no_overlap.*one_current_version"):
        validate_history(make_df(spark, DIM_CUSTOMER, versions))


@pytest.mark.usefixtures("colliding_keys")
def test_late_load_corrects_history_and_preserves_keys_after_interruption(
    spark, warehouse
):
    initial_changes = [
        *CUSTOMER_LIFECYCLE_CHANGES,
        make_customer_change(7, 0, "insert", customer_id="bystander"),
    ]
    # Backdate the upgrade by one day, which removes the version effective on day 2.
    backdated_changes = [make_customer_change(8, 1, segment="premium")]
    merge_customer_load(
        warehouse, "first", make_df(spark, CUSTOMER_CHANGES, initial_changes)
    )
    key_columns = ("customer_id", "effective_date", "customer_key")
    versions_before = set(
        collect_sorted_tuples(warehouse.read(MERGED_CUSTOMERS), *key_columns)
    )

    late_df = make_df(spark, CUSTOMER_CHANGES, backdated_changes)
    with stopped_at(
        Warehouse, "conform", when=lambda table, _: table is MERGED_CUSTOMERS
    ):
        merge_customer_load(warehouse, "second", late_df)
    assert merge_customer_load(warehouse, "second", late_df)
    assert not merge_customer_load(warehouse, "second", late_df)

    merged_df = warehouse.contents(MERGED_CUSTOMERS)
    rebuilt_df = customer_history(
        make_df(spark, CUSTOMER_CHANGES, initial_changes + backdated_changes)
    )
    assert collect_sorted_tuples(
        merged_df.drop("customer_key")
    ) == collect_sorted_tuples(rebuilt_df.drop("customer_key"))
    versions_after = set(collect_sorted_tuples(merged_df, *key_columns))
    assert [version[:2] for version in versions_before - versions_after] == [
        ("1", day(2))
    ]
    assert len({key for _, _, key in versions_after}) == len(versions_after)
    assert collect_sorted_tuples(warehouse.contents(MERGE_LOG))[1] == (
        "second",
        1,
        1,
        1,
        1,
        4,
        2,
    )


def test_single_customer_load_reads_one_bucket_of_change_history(
    spark, warehouse, monkeypatch
):
    initial_changes = [
        make_customer_change(n, 0, "insert", segment="basic") | {"customer_id": str(n)}
        for n in range(50)
    ]
    merge_customer_load(
        warehouse, "first", make_df(spark, CUSTOMER_CHANGES, initial_changes)
    )
    scanned_files = []

    def spy_customer_history(changes_df):
        scanned_files.extend(
            path for path in changes_df.inputFiles() if LOADED_CHANGES.name in path
        )
        return customer_history(changes_df)

    monkeypatch.setattr(customer_merge, "customer_history", spy_customer_history)
    update_df = make_df(
        spark, CUSTOMER_CHANGES, [make_customer_change(50, 3, segment="premium")]
    )
    merge_customer_load(warehouse, "second", update_df)
    assert len({path.split("/")[-3] for path in scanned_files}) == 1
    assert len(warehouse.partition_values(LOADED_CHANGES)) > 1
    assert collect_sorted_tuples(warehouse.contents(MERGE_LOG))[1] == (
        "second",
        1,
        1,
        0,
        1,
        51,
        50,
    )


def test_facts_join_customer_version_effective_on_event_date(spark):
    history_df = customer_history(
        make_df(spark, CUSTOMER_CHANGES, CUSTOMER_LIFECYCLE_CHANGES)
    )
    key_by_version = dict(collect_sorted_tuples(history_df, "version", "customer_key"))
    events_df = make_df(
        spark, USER_EVENTS, [event(at(days=offset)) for offset in (-1, 1, 2, 4, 9)]
    )
    facts_df = build_customer_activity_fact(
        events_df, history_df, build_product_dimension(make_df(spark, PRODUCTS, []))
    )
    assert collect_sorted_tuples(
        facts_df, "day", "customer_key", "segment", "has_product"
    ) == [
        (day(-1), None, None, False),
        (day(1), key_by_version[1], "basic", False),
        (day(2), key_by_version[2], "premium", False),
        (day(4), None, None, False),
        (day(9), key_by_version[3], "premium", False),
    ]


def test_fact_aggregation_reuses_customer_join_partitioning_and_adds_key_after_shuffles(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history_df = customer_history(
        make_df(session, CUSTOMER_CHANGES, CUSTOMER_LIFECYCLE_CHANGES)
    )
    products_df = build_product_dimension(
        make_df(session, PRODUCTS, [{"product_id": 1}])
    )
    facts_df = build_customer_activity_fact(
        make_df(session, USER_EVENTS, [event()]), history_df, products_df
    )
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (.*)", get_physical_plan(facts_df)
    )
    shuffle_keys = [
        re.findall(r"(\w+)#", partitioning)
        for columns, partitioning in shuffles
        if "revenue" in columns
    ]
    assert shuffle_keys == [["_product"], ["customer_id", "day"], ["_month"]]
    assert not any("activity_key" in columns for columns, _ in shuffles)


def test_facts_count_each_session_once_and_preserve_nulls_and_duplicates(
    spark, source, warehouse
):
    purchase_event = event(event_type="purchase", event_value=2.5)
    null_key_event = event(
        at(days=30), user_id=None, product_id=None, event_type=None, session_id=None
    )
    events = [
        *[purchase_event, null_key_event] * 2,
        event(at(minutes=5), event_type="purchase", event_value=-1.0, session_id="s2"),
        event(at(minutes=6), event_type="purchase", session_id=None),
        event(at(minutes=10), user_id="", product_id=" 01"),
        event(at(days=2, minutes=5), product_id="one", session_id="s2"),
        event(None),
    ]
    deliver(source, USER_EVENTS, events)
    deliver(source, CUSTOMER_CHANGES, CUSTOMER_LIFECYCLE_CHANGES)
    deliver(source, PRODUCTS, [{"product_id": 1, "ingestion_timestamp": NOON}] * 2)
    fact_customer_activity(spark, str(source), warehouse.root)
    columns = (
        "customer_id",
        "date_key",
        "segment",
        "has_product",
        "activity_count",
        "revenue",
    )
    assert collect_sorted_tuples(
        warehouse.read(FACT_CUSTOMER_ACTIVITY), *columns, "session_duration"
    ) == [
        (None, 20250312, None, False, 2, 0.0, None),
        ("", 20250210, None, True, 1, 0.0, 10),
        ("1", 20250210, "basic", True, 4, 4.0, 2890),
        ("1", 20250212, "premium", False, 1, 0.0, 2880),
    ]
    files = list_data_files(to_local_path(warehouse.location(FACT_CUSTOMER_ACTIVITY)))
    assert sorted(path.parent.name for path in files) == ["month=2", "month=3"]


def test_product_keys_are_stable_when_new_products_are_added(spark):
    def get_product_keys(*product_ids):
        records = [
            {"product_id": product_id, "ingestion_timestamp": NOON}
            for product_id in product_ids
        ]
        dim_product_df = build_product_dimension(make_df(spark, PRODUCTS, records))
        return set(collect_sorted_tuples(dim_product_df, "product_id", "product_key"))

    assert get_product_keys(5, 2**40) < get_product_keys(1, 5, 5, 9, 2**40, None)


def test_date_dimension_has_no_gaps_and_flags_recurring_and_one_off_holidays(spark):
    events_df = make_df(
        spark, USER_EVENTS, [event(at(days=-2)), event(at(days=1)), event(None)]
    )
    dim_date_df = build_date_dimension(
        events_df, holidays=["02-09", "2025-02-11", "2024-02-10"]
    )
    assert collect_sorted_tuples(
        dim_date_df, "date_key", "day_name", "is_weekend", "is_holiday"
    ) == [
        (20250208, "Saturday", True, False),
        (20250209, "Sunday", True, True),
        (20250210, "Monday", False, False),
        (20250211, "Tuesday", False, True),
    ]
