"""Expectation suites for validating a table, each evaluated in a single pass."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.quality.lineage import PASS_THRESHOLD_PCT, record_outcomes
from cartlake.silver.aggregates import USER_BEHAVIOR, build_silver
from cartlake.sources import TableFolder, Warehouse
from cartlake.sources.local_rows import create_local_df


@dataclass(frozen=True, eq=False)
class Expectation:
    """A data quality assertion on a table.

    Passes if ``column`` exists, the table has at least ``min_rows`` rows, and no row matches the
    violation predicate ``offends``.
    """

    name: str
    column: str | None = None
    offends: Column | None = None
    min_rows: int = 0


class ExpectationResult(NamedTuple):
    """Result of one expectation. ``unexpected_count`` is None if no row-level check ran."""

    expectation: str
    element_count: int
    unexpected_count: int | None
    success: bool


def expect_min_row_count(count: int) -> Expectation:
    return Expectation("row_count_min", min_rows=count)


def expect_column_exists(column: str) -> Expectation:
    return Expectation(f"{column}_exists", column)


def expect_not_null(column: str) -> Expectation:
    return Expectation(f"{column}_not_null", column, F.isnull(column))


def expect_min_value(column: str, minimum: float) -> Expectation:
    """Expect values of at least ``minimum``. Nulls are ignored; see ``expect_not_null``."""
    return Expectation(f"{column}_min", column, F.col(column) < minimum)


def expect_in_set(column: str, allowed_values: Collection) -> Expectation:
    """Expect values to be in ``allowed_values``. Nulls are ignored; see ``expect_not_null``."""
    return Expectation(f"{column}_in_set", column, ~F.col(column).isin(*allowed_values))


def user_behavior_suite() -> list[Expectation]:
    """Return the expectations on the silver user table that the gold layer depends on."""
    return [
        expect_min_row_count(1),
        expect_column_exists("user_id"),
        expect_not_null("user_id"),
        expect_min_value("total_events", 1),
        expect_in_set("user_segment", ["new", "engaged"]),
    ]


def evaluate_suite(
    df: DataFrame, suite: Sequence[Expectation]
) -> list[ExpectationResult]:
    """Evaluate each expectation. A missing column fails the expectation instead of raising."""
    applicable = [
        check for check in suite if check.column is None or check.column in df.columns
    ]
    row_checks = [check for check in applicable if check.offends is not None]
    row_count, *counts = df.agg(
        F.count("*"), *(F.count_if(check.offends) for check in row_checks)
    ).first()
    unexpected_counts = dict(zip(row_checks, counts, strict=True))
    return [
        ExpectationResult(
            check.name,
            row_count,
            unexpected_counts.get(check),
            check in applicable
            and row_count >= check.min_rows
            and not unexpected_counts.get(check),
        )
        for check in suite
    ]


def success_pct(results: Sequence[ExpectationResult]) -> float:
    return 100 * sum(result.success for result in results) / len(results)


def suite_passed(results: Sequence[ExpectationResult]) -> bool:
    """Return whether the suite meets the pass threshold; false if it produced no results."""
    return bool(results) and success_pct(results) >= PASS_THRESHOLD_PCT


def record_suite_result(
    warehouse: Warehouse, results: Sequence[ExpectationResult]
) -> None:
    """Append the suite's overall outcome to the lineage log."""
    outcome = ("validation_suite", "validation", suite_passed(results))
    record_outcomes(warehouse, "suite_runner", [outcome])


def dq_expectations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the silver user table against its five expectations and log whether it passed."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_silver(TableFolder(spark, source_dir), warehouse, [USER_BEHAVIOR])
    results = evaluate_suite(
        warehouse.read_as_stored(USER_BEHAVIOR), user_behavior_suite()
    )
    record_suite_result(warehouse, results)
    return create_local_df(
        spark,
        [(*result, success_pct(results), suite_passed(results)) for result in results],
        """expectation string, element_count bigint, unexpected_count bigint, success boolean,
        suite_success_pct double, suite_passed boolean""",
    )
