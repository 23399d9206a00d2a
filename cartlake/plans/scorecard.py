"""Scorecard that runs all bronze checks and summarizes them by six data quality dimensions."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import quality
from cartlake.defaults import AS_OF
from cartlake.functions.lateness import delay_seconds
from cartlake.functions.measures import percent
from cartlake.operators.rows import aggregate_to_rows, union_all, union_labelled
from cartlake.quality.arrivals import (
    EVENT_TIME_COLUMNS,
    TIMELINESS_CHECKS,
    delay_metrics,
    is_fresh,
)
from cartlake.quality.event_rules import (
    EventRules,
    event_rule_predicates,
    is_accurate,
    null_count_aggregates,
)
from cartlake.quality.lineage import record_outcomes
from cartlake.quality.values import VALUE_RULES
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import INGESTION_TIME_COLUMN, STREAMED_TABLES, USER_EVENTS

FINDINGS = Table(
    "quality_findings",
    "monitoring",
    "dimension string, check_name string, passed boolean, checked_on date",
    stamp="processed_at",
    partition_by=("checked_on",),
)


@dataclass(frozen=True)
class PassThresholds:
    """The percentage of a dimension's checks that must pass.

    Each check already applies its dimension's own tolerance, such as 99.9% accuracy, under 5% nulls
    or full referential integrity, so by default every check in a dimension must pass.
    """

    completeness: float = 100.0
    accuracy: float = 100.0
    consistency: float = 100.0
    validity: float = 100.0
    timeliness: float = 100.0
    integrity: float = 100.0


def run_bronze_checks(
    spark: SparkSession, source_dir: str, as_of: date, rules: EventRules = EventRules()
) -> DataFrame:
    """Return ``dimension``, ``check_name`` and ``passed`` for every bronze check.

    Delay checks cover rows ingested on the day before ``as_of``.
    """
    schema_report = quality.dq_schema_validation(spark, source_dir)
    reports = {
        "consistency": [
            quality.dq_duplicates(spark, source_dir),
            quality.dq_session_consistency(spark, source_dir),
        ],
        "validity": [schema_report.withColumn("passed", F.col("status") == "ok")],
        "integrity": [quality.dq_referential_integrity(spark, source_dir)],
    }
    findings = {
        name: union_all(map(_as_findings, dfs)) for name, dfs in reports.items()
    }
    source = TableFolder(spark, source_dir)
    row_check_dfs = (
        aggregate_to_rows(
            source.read(table), _row_check_aggregates(table, as_of, rules)
        ).dropna()
        for table in dict.fromkeys([*VALUE_RULES, *STREAMED_TABLES])
    )
    return union_all([union_labelled("dimension", findings), *row_check_dfs])


def _row_check_aggregates(
    table: Table, as_of: date, rules: EventRules
) -> Iterator[dict[str, object]]:
    """Yield aggregate expressions for the checks that need no join or grouping.

    A null result means the check had no rows to evaluate.
    """

    def build_check(dimension: str, name: str, passed: Column) -> dict[str, object]:
        return {
            "dimension": dimension,
            "check_name": f"{table.name}.{name}",
            "passed": passed,
        }

    predicates = {name: F.expr(sql) for name, sql in VALUE_RULES.get(table, {}).items()}
    if table is USER_EVENTS:
        predicates |= event_rule_predicates(rules)
        for null_stats in null_count_aggregates():
            yield build_check(
                "completeness", null_stats["column_name"], null_stats["passed"]
            )
    for name, predicate in predicates.items():
        yield build_check(
            "accuracy", name, is_accurate(F.count(predicate), F.count_if(~predicate))
        )
    if table in EVENT_TIME_COLUMNS:
        is_previous_day = F.to_date(INGESTION_TIME_COLUMN) == as_of - timedelta(days=1)
        metrics = delay_metrics(
            F.when(is_previous_day, delay_seconds(EVENT_TIME_COLUMNS[table]))
        )
        for name in TIMELINESS_CHECKS:
            yield build_check(
                "timeliness", name, F.when(metrics["row_count"] > 0, metrics[name])
            )
    if table in STREAMED_TABLES:
        as_of_ts = F.lit(as_of).cast("timestamp")
        last_arrival = F.max(
            F.when(
                F.col(INGESTION_TIME_COLUMN) < as_of_ts, F.col(INGESTION_TIME_COLUMN)
            )
        )
        yield build_check("timeliness", "is_fresh", is_fresh(last_arrival, as_of_ts))


def _as_findings(report: DataFrame) -> DataFrame:
    """Convert a report to findings, concatenating its ``*_name`` columns into ``check_name``."""
    name_columns = [name for name in report.columns if name.endswith("_name")]
    return report.select(F.concat_ws(".", *name_columns).alias("check_name"), "passed")


def score_dimensions(
    findings: DataFrame, thresholds: PassThresholds = PassThresholds()
) -> DataFrame:
    """Return each dimension's check counts, pass rate, and whether it meets its threshold."""
    threshold_map = F.create_map(
        *(F.lit(value) for pair in asdict(thresholds).items() for value in pair)
    )
    pass_rate = percent(F.count_if("passed"), F.count("*"))
    return findings.groupBy("dimension").agg(
        F.count("*").alias("total_checks"),
        F.count_if("passed").alias("passed_checks"),
        pass_rate.alias("success_rate_pct"),
        (pass_rate >= threshold_map[F.col("dimension")]).alias("meets_threshold"),
    )


def quality_scorecard_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    rules: EventRules = EventRules(),
    thresholds: PassThresholds = PassThresholds(),
) -> DataFrame:
    """Run all bronze checks, store the findings, and log a result for each quality dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    findings = run_bronze_checks(spark, source_dir, as_of, rules)
    warehouse.replace_partitions(FINDINGS, findings, checked_on=as_of)
    scores = score_dimensions(warehouse.read_partitions(FINDINGS, [as_of]), thresholds)
    results = scores.select("dimension", "meets_threshold").collect()
    outcomes = [
        (f"bronze_{dimension}", "bronze", passed) for dimension, passed in results
    ]
    record_outcomes(warehouse, "scorecard", outcomes)
    return scores
