"""Silver layer cleansing job with row count reconciliation against bronze."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import map_concurrently, run_concurrently
from cartlake.derivation import Derivation, build_tables
from cartlake.functions.measures import total
from cartlake.operators.joins import lookup_join
from cartlake.operators.rows import concat_single_rows
from cartlake.silver import behavior, events, health, logistics, metrics, sessions
from cartlake.sources import Table, TableFolder, Warehouse, inputs
from cartlake.sources.local_rows import create_local_df

DERIVATIONS = {
    sessions.VALIDATED_SESSIONS: Derivation(
        sessions.validate_sessions, [inputs.USER_SESSIONS]
    ),
    metrics.STANDARD_METRICS: Derivation(
        metrics.standardize_metrics, [inputs.PRODUCT_METRICS]
    ),
    behavior.BEHAVIOR_SCORES: Derivation(
        behavior.score_behavior, [inputs.CUSTOMER_BEHAVIOR]
    ),
    health.SYSTEM_HEALTH: Derivation(health.rate_system_health, [inputs.API_LOGS]),
    logistics.LOGISTICS_IMPACT: Derivation(
        logistics.describe_disruptions, [inputs.WEATHER, inputs.API_LOGS]
    ),
}


class ReconciliationSpec(NamedTuple):
    """Defines how to reconcile a silver table with its bronze source.

    Attributes:
        usable: Function that filters out rejected source rows.
        grain: SQL expressions for the grouping key that merges valid rows into one silver row.
        flagged: SQL predicate matching output rows that need review.
    """

    table: Table
    source: Table
    usable: Callable[[DataFrame], DataFrame]
    grain: Sequence[str]
    flagged: str


RECONCILIATION_SPECS = {
    "silver_events_clean": ReconciliationSpec(
        events.CLEAN_EVENTS,
        inputs.USER_EVENTS,
        events.valid_events,
        ["event_id"],
        "session_id IS NOT NULL AND is_valid_session IS NULL",
    ),
    "silver_user_sessions": ReconciliationSpec(
        sessions.VALIDATED_SESSIONS,
        inputs.USER_SESSIONS,
        sessions.identified_reports,
        ["session_id"],
        "NOT is_valid_session",
    ),
    "silver_product_metrics": ReconciliationSpec(
        metrics.STANDARD_METRICS,
        inputs.PRODUCT_METRICS,
        metrics.complete_measurements,
        metrics.MEASUREMENT_COLUMNS,
        "is_outlier",
    ),
    "silver_customer_behavior": ReconciliationSpec(
        behavior.BEHAVIOR_SCORES,
        inputs.CUSTOMER_BEHAVIOR,
        behavior.complete_records,
        ["customer_id", "behavior_type"],
        "is_anomaly",
    ),
    "silver_system_health": ReconciliationSpec(
        health.SYSTEM_HEALTH,
        inputs.API_LOGS,
        health.rated_calls,
        ["api_source", "to_date(call_timestamp)"],
        "status = 'critical'",
    ),
    "silver_logistics_impact": ReconciliationSpec(
        logistics.LOGISTICS_IMPACT,
        inputs.WEATHER,
        logistics.located_readings,
        ["location_id", "to_date(observation_time)"],
        "severity = 'high'",
    ),
}


def reconcile_row_counts(bronze: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Reconcile each silver table's row count with its bronze source. Raises on a mismatch."""

    def reconcile_table(name: str) -> tuple:
        table, source, filter_valid, grain, flag_sql = RECONCILIATION_SPECS[name]
        bronze_df = bronze.read(source)
        silver_df = warehouse.contents(table)
        if table is events.CLEAN_EVENTS:
            sessions_df = warehouse.contents(sessions.VALIDATED_SESSIONS)
            silver_df = lookup_join(
                silver_df,
                sessions_df.select("session_id", "is_valid_session"),
                "session_id",
            )
        key_counts = filter_valid(bronze_df).groupBy(*map(F.expr, grain)).count()
        is_flagged = F.expr(flag_sql)
        counts = concat_single_rows(
            bronze_df.agg(F.count("*").alias("given")),
            key_counts.agg(
                total("count").alias("usable"),
                total(F.col("count") - 1).alias("merged"),
            ),
            silver_df.agg(
                F.count("*").alias("written"), F.count_if(is_flagged).alias("flagged")
            ),
        ).first()
        if counts.merged + counts.written != counts.usable:
            raise RuntimeError(f"{name} does not add up to its bronze rows: {counts}")
        rejected_count = counts.given - counts.usable
        return (
            name,
            counts.given,
            rejected_count,
            counts.merged,
            counts.written,
            counts.flagged,
        )

    return create_local_df(
        warehouse.spark,
        map_concurrently(warehouse.spark, reconcile_table, RECONCILIATION_SPECS),
        """table_name string, input_rows bigint, rejected_rows bigint, merged_rows bigint,
        row_count bigint, flagged_rows bigint""",
    )


def silver_cleansing_job(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the six cleaned silver tables and reconcile their row counts with bronze.

    Each row is written, merged or rejected. Flagged rows are retained and do not fail the job.
    """
    bronze = TableFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_concurrently(
        spark,
        lambda: events.write_clean_events(bronze.read(inputs.USER_EVENTS), warehouse),
        lambda: build_tables(DERIVATIONS, bronze, warehouse),
    )
    return reconcile_row_counts(bronze, warehouse)
