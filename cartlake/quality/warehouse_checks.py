"""Nightly data quality checks for all three layers. Failures are logged and non-blocking."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import functions as F

from cartlake.concurrency import map_concurrently
from cartlake.gold.business import GOLD_TABLES
from cartlake.quality.expectations import (
    ExpectationResult,
    evaluate_suite,
    record_suite_result,
    user_behavior_suite,
)
from cartlake.quality.lineage import record_outcomes
from cartlake.session import SPARK_ERRORS
from cartlake.silver.aggregates import PRODUCT_ANALYTICS, SILVER_TABLES, USER_BEHAVIOR
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import API_LOGS, PRODUCTS, USER_EVENTS, WEATHER

logger = logging.getLogger(__name__)

# The bronze tables that silver is built from.
CHECKED_BRONZE_TABLES = (USER_EVENTS, PRODUCTS, WEATHER, API_LOGS)

# These tables must be non-empty and have no rows matching any of their predicates.
VIOLATION_PREDICATES = {
    USER_BEHAVIOR: {"nulls": "user_id IS NULL", "positive_events": "total_events <= 0"},
    PRODUCT_ANALYTICS: {
        "conversion_rate": "conversion_rate NOT BETWEEN 0 AND 1",
        "logic": "total_purchases > total_views",
    },
}


class CheckResult(NamedTuple):
    """Result of one check. ``observed`` is the row or violation count, or None if the read failed."""

    dataset: str
    layer: str
    observed: int | None
    passed: bool

    @property
    def is_critical(self) -> bool:
        """Whether the table was unreadable. Empty tables and rule violations are only warnings."""
        return self.observed is None


@dataclass(frozen=True)
class QualityReport:
    """Check and expectation results from one data quality run over the warehouse."""

    checks: Sequence[CheckResult]
    expectations: Sequence[ExpectationResult]

    def summary(self) -> dict[str, float]:
        """Return check counts and the success rate. Failed checks include critical failures."""
        passed_count = sum(check.passed for check in self.checks)
        return {
            "total_checks": len(self.checks),
            "passed_checks": passed_count,
            "failed_checks": len(self.checks) - passed_count,
            "critical_failures": sum(check.is_critical for check in self.checks),
            "success_rate_pct": 100 * passed_count / len(self.checks),
        }


def check_table(folder: TableFolder, table: Table) -> list[CheckResult]:
    """Run all checks for a table in a single scan."""
    rules = {
        f"{table.name}_{name}": sql
        for name, sql in VIOLATION_PREDICATES.get(table, {}).items()
    }
    count_exprs = [F.count("*"), *(F.count_if(F.expr(sql)) for sql in rules.values())]
    try:
        row_count, *violation_counts = folder.read(table).agg(*count_exprs).first()
    except SPARK_ERRORS:
        logger.exception("%s cannot be read", table.name)
        return [
            CheckResult(name, table.layer, None, False) for name in (table.name, *rules)
        ]
    return [
        CheckResult(table.name, table.layer, row_count, row_count > 0),
        *(
            CheckResult(name, table.layer, n, n == 0)
            for name, n in zip(rules, violation_counts)
        ),
    ]


def check_warehouse(bronze: TableFolder, warehouse: Warehouse) -> QualityReport:
    """Check the stored tables, run the expectations, and append all outcomes to the lineage log."""
    targets = [(bronze, table) for table in CHECKED_BRONZE_TABLES]
    targets += [(warehouse, table) for table in (*SILVER_TABLES, *GOLD_TABLES)]
    table_results = map_concurrently(
        warehouse.spark, lambda target: check_table(*target), targets
    )
    report = QualityReport(
        list(chain.from_iterable(table_results)), _run_expectations(warehouse)
    )

    outcomes = [(check.dataset, check.layer, check.passed) for check in report.checks]
    record_outcomes(warehouse, "rule_runner", outcomes)
    record_suite_result(warehouse, report.expectations)
    for check in report.checks:
        if not check.passed and not check.is_critical:
            logger.warning(
                "check %s failed: observed %d rows", check.dataset, check.observed
            )
    logger.info("quality summary: %s", report.summary())
    return report


def _run_expectations(warehouse: Warehouse) -> list[ExpectationResult]:
    try:
        return evaluate_suite(
            warehouse.read_as_stored(USER_BEHAVIOR), user_behavior_suite()
        )
    except SPARK_ERRORS:
        logger.exception(
            "the expectations on %s cannot be evaluated", USER_BEHAVIOR.name
        )
        return []
