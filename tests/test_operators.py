"""Tests comparing DataFrame operators with pure Python reference implementations."""

import random
import statistics

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlake.operators.components import connected_components
from cartlake.operators.joins import asof_join, lookup_join
from cartlake.operators.latest import latest_per_key
from cartlake.operators.outliers import clip_outliers, flag_outliers
from cartlake.operators.ranking import with_global_row_number
from cartlake.operators.rules import count_rule_failures
from cartlake.operators.surrogates import with_unique_keys
from cartlake.session import configure_session
from cartlake.sources.local_rows import create_local_df
from tests.support import get_physical_plan, collect_sorted_tuples

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)
keyed_timestamps = st.sets(
    st.tuples(st.integers(0, 2), st.integers(0, 60)), min_size=5, max_size=40
)


@pytest.fixture
def spread_out(spark):
    """Return a session that triggers cluster-scale shuffles and skew handling on small inputs."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return session


def test_global_row_number_matches_sort_order_across_partitions(spread_out):
    rng = random.Random(1)
    rows = [(row_id, rng.choice([0, 0, 1, row_id])) for row_id in range(2000)]
    df = create_local_df(spread_out, rows, "id int, score int")
    numbered_df = with_global_row_number(df, [F.desc("score"), F.asc("id")], "place")
    expected = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert collect_sorted_tuples(numbered_df, "place", "id", "score") == [
        (row_number, *row) for row_number, row in enumerate(expected, start=1)
    ]


def test_lookup_join_splits_skewed_partition(spread_out):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spread_out.range(30_000, numPartitions=8).select(
        join_key, F.md5(F.bin("id")).alias("load")
    )
    lookup_df = spread_out.range(30_000).groupBy(F.col("id").alias("key")).count()
    totals_df = lookup_join(skewed_df, lookup_df, "key").agg(
        F.sum("count"), F.max("load")
    )
    assert totals_df.collect()[0][0] == 30_000
    assert "skew=true" in get_physical_plan(totals_df)


@few_examples
@given(lookups=keyed_timestamps, changes=keyed_timestamps)
@example(
    lookups={(0, 0), (0, 10), (0, 11), (0, 59), (1, 5)},
    changes={(0, 1), (0, 10), (0, 19)},
)
def test_asof_join_matches_latest_version_regardless_of_period(spark, lookups, changes):
    def get_version_as_of(key, time):
        return max(
            (start for k, start in changes if k == key and start <= time), default=None
        )

    left_df = create_local_df(spark, lookups, "key int, time int")
    right_df = create_local_df(spark, changes, "key int, time int").withColumn(
        "since", F.col("time")
    )
    expected = [(*lookup, get_version_as_of(*lookup)) for lookup in sorted(lookups)]
    for period in (None, F.floor(F.col("time") / 10)):
        assert (
            collect_sorted_tuples(asof_join(left_df, right_df, "key", "time", period))
            == expected
        )


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        (1, 1, "old"),
        (1, 2, None),
        (2, None, "z"),
        (2, 1, "a"),
        (2, 1, "b"),
        (None, 1, "x"),
    ]
    df = create_local_df(spark, rows, "key int, version int, text string")
    latest_df = latest_per_key(df, ["key"], ["version"], copies=F.count("*"))
    assert collect_sorted_tuples(latest_df) == [
        (None, 1, "x", 1),
        (1, 2, None, 2),
        (2, 1, "b", 3),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((300, leaf) for leaf in range(100, 300)),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    edges += [(700, 700), edges[0]]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            connected_components(create_local_df(spark, edges, "a int, b int"))
        )
        == expected
    )


def test_single_row_and_constant_groups_have_no_outliers(spark):
    rows = [
        ("single", 5.0),
        *[("equal", 0.1)] * 30,
        *[("mixed", 1.0)] * 30,
        ("mixed", 99.0),
    ]
    flagged_df = flag_outliers(
        create_local_df(spark, rows, "name string, x double"), "name", "x", "odd"
    )
    assert collect_sorted_tuples(flagged_df.filter("odd IS NOT FALSE")) == [
        ("mixed", 99.0, True)
    ]


def test_clip_outliers_matches_iterative_sigma_clipping(spark):
    rng, max_passes = random.Random(3), 3
    groups = {
        "single": [1.0],
        "equal": [0.1] * 20,
        "masked": [rng.uniform(0, 1) for _ in range(60)] + [30.0, 9000.0],
        "endless": [0.0] * 60 + [100.0**power for power in range(6)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_df(spark, rows, "name string, x double")
    clipped_df = clip_outliers(df, "name", "x", max_passes)
    stats_by_group = {row.name: row for row in clipped_df.collect()}

    for name, values in groups.items():
        retained, passes = values, 0
        while passes < max_passes and len(set(retained)) > 1:
            mean, stddev = statistics.mean(retained), statistics.stdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
            if inliers == retained:
                break
            retained, passes = inliers, passes + 1
        row = stats_by_group[name]
        assert (row.total, row.kept, row.passes) == (len(values), len(retained), passes)
        assert (row.mean, row.highest) == pytest.approx(
            (statistics.mean(retained), max(retained))
        )


def test_only_colliding_surrogate_keys_are_replaced(spark):
    df = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d")], "key bigint, id string"
    )
    existing_keys_df = create_local_df(spark, [(3,), (4,), (4,)], "key bigint")
    keys = dict(
        collect_sorted_tuples(
            with_unique_keys(df, "key", ["id"], existing_keys_df), "id", "key"
        )
    )
    assert keys["c"] == 2
    assert len({*keys.values(), 3, 4}) == 6


def test_rule_counts_include_only_applicable_rows(spark):
    df = create_local_df(spark, zip([1, -1, None]), "x int")
    counts_df = count_rule_failures(
        df, {"positive": F.col("x") > 0, "present": F.isnotnull("x")}
    )
    assert collect_sorted_tuples(counts_df) == [("positive", 2, 1), ("present", 3, 1)]
