"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import inspect
import re

import pytest

from cartlake import TableFolder, models
from cartlake.defaults import AS_OF
from cartlake.gold.business import DAILY_SUMMARY, gold_daily_summary
from cartlake.jobs import JOBS
from cartlake.plans.scorecard import run_bronze_checks
from cartlake.plans.setup import create_warehouse, refresh_catalog
from cartlake.silver.aggregates import API_PERFORMANCE, attach_product_activity
from cartlake.sources.catalog import Database
from cartlake.sources.inputs import PRODUCTS, USER_EVENTS
from tests.support import get_physical_plan

# The result's query plan covers the whole job unless it writes tables or runs multiple passes.
MULTI_PASS_JOBS = {
    *models.__all__,
    "customer_identity_groups",
    "metric_robust_baselines",
}
REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "warehouse_dir" not in inspect.signature(job).parameters
    and name not in MULTI_PASS_JOBS
]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_unpartitioned_windows_and_python_udfs(
    spark, shop_tables, name
):
    plan = get_physical_plan(JOBS[name](spark, str(shop_tables)))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[\w#]+ (ASC|DESC))", plan
    )


def test_product_activity_scans_events_once_with_column_pruning_and_pushdown(
    spark, shop_tables
):
    read_table = TableFolder(spark, str(shop_tables)).read
    plan = get_physical_plan(
        attach_product_activity(read_table(PRODUCTS), read_table(USER_EVENTS))
    )
    assert plan.count("ReadSchema") == 2
    assert "ReadSchema: struct<event_type:string,product_id:string>" in plan
    assert "Or(EqualTo(event_type,view),EqualTo(event_type,purchase))" in plan


def test_conversion_funnel_reuses_shuffle_exchange(spark, shop_tables):
    funnel_df = JOBS["conversion_funnel"](spark, str(shop_tables))
    funnel_df.collect()
    assert "ReusedExchange" in get_physical_plan(funnel_df)


def test_top_products_applies_window_group_limit_before_shuffle(spark, shop_tables):
    plan = get_physical_plan(JOBS["top_products_by_category"](spark, str(shop_tables)))
    assert "row_number(), 5, Partial" in plan


def test_scorecard_evaluates_row_rules_in_one_scan_per_table(spark, shop_tables):
    plan = get_physical_plan(run_bronze_checks(spark, str(shop_tables), AS_OF))
    assert plan.count("ReadSchema") <= 26


def test_catalog_reads_prune_day_and_month_partitions(spark, odd_tables, warehouse):
    database = Database(warehouse)
    create_warehouse(database)
    gold_daily_summary(spark, str(odd_tables), warehouse.root)
    refresh_catalog(database)
    for table in (API_PERFORMANCE, DAILY_SUMMARY):
        df = database.read(table)
        partition_filter = f"{table.partition_by[0]} = '2025-01-01'"
        assert len(df.where(partition_filter).inputFiles()) == 1 < len(df.inputFiles())
