"""Accuracy and completeness checks for bronze events."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.defaults import EVENT_TYPES
from cartlake.functions.measures import percent
from cartlake.operators.rows import aggregate_to_rows
from cartlake.operators.rules import count_rule_failures
from cartlake.sources import TableFolder
from cartlake.sources.inputs import USER_EVENTS

# A rule passes at 99.9% accuracy: at most one failure in this many rows.
ROWS_PER_TOLERATED_FAILURE = 1000

# Critical columns allow no nulls; other columns and the overall rate must stay below the threshold.
CRITICAL_COLUMNS = ("event_id", "user_id", "event_type", "event_timestamp")
OTHER_REQUIRED_COLUMNS = ("product_id",)
NULL_PCT_THRESHOLD = 5


@dataclass(frozen=True)
class EventRules:
    """Event validation rules. The ID pattern and limits must be widened as the shop grows."""

    event_id_pattern: str = r"evt_[0-9]{5}"
    max_user_id: int = 1000
    max_product_id: int = 1000
    event_types: tuple[str, ...] = EVENT_TYPES


def is_accurate(checked_count: Column, failed_count: Column) -> Column:
    """Return whether a rule's failure rate is within tolerance."""
    return failed_count * ROWS_PER_TOLERATED_FAILURE <= checked_count


def accuracy_report(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the ``count_rule_failures`` counts with each rule's accuracy and pass/fail result."""
    checked_count = F.col("checked_rows")
    failed_count = F.col("failed_rows")
    return count_rule_failures(df, rules).withColumns(
        {
            "accuracy_pct": percent(checked_count - failed_count, checked_count),
            "passed": is_accurate(checked_count, failed_count),
        }
    )


def event_accuracy_report(
    events: DataFrame, rules: EventRules = EventRules()
) -> DataFrame:
    """Report the accuracy of raw values per rule. Nulls are left to the completeness check."""
    return accuracy_report(events, event_rule_predicates(rules))


def event_rule_predicates(rules: EventRules) -> dict[str, Column]:
    """Return a predicate per rule: true if the event passes, null if the rule does not apply."""

    def is_id_in_range(column: str, max_id: int) -> Column:
        numeric_id = F.when(
            F.col(column).rlike(r"^[0-9]+\z"), F.col(column).try_cast("bigint")
        )
        return F.when(
            F.isnotnull(column), numeric_id.between(1, max_id).eqNullSafe(True)
        )

    return {
        "event_id_format": F.col("event_id").rlike(rf"^(?:{rules.event_id_pattern})\z"),
        "user_id_range": is_id_in_range("user_id", rules.max_user_id),
        "product_id_range": is_id_in_range("product_id", rules.max_product_id),
        "event_type_allowed": F.col("event_type").isin(*rules.event_types),
        "timestamp_readable": F.isnotnull("event_timestamp"),
    }


def completeness_report(
    df: DataFrame,
    critical_columns: tuple[str, ...] = CRITICAL_COLUMNS,
    other_columns: tuple[str, ...] = OTHER_REQUIRED_COLUMNS,
) -> DataFrame:
    """Report null counts per required column, plus an ``overall`` row across all of them."""
    return aggregate_to_rows(df, null_count_aggregates(critical_columns, other_columns))


def null_count_aggregates(
    critical_columns: tuple[str, ...] = CRITICAL_COLUMNS,
    other_columns: tuple[str, ...] = OTHER_REQUIRED_COLUMNS,
) -> Iterator[dict[str, object]]:
    """Yield the aggregate expressions for each row of ``completeness_report``."""
    required = (*critical_columns, *other_columns)
    for label, columns in (
        {name: [name] for name in required} | {"overall": required}
    ).items():
        value_count = F.count("*") * len(columns)
        null_count = sum(F.count_if(F.isnull(c)) for c in columns)
        null_pct = F.zeroifnull(percent(null_count, value_count))
        yield {
            "column_name": label,
            "value_count": value_count,
            "null_count": null_count,
            "null_pct": null_pct,
            "is_critical": label in critical_columns,
            "passed": (
                null_count == 0
                if label in critical_columns
                else null_pct < NULL_PCT_THRESHOLD
            ),
        }


def dq_event_rules(
    spark: SparkSession, source_dir: str, rules: EventRules = EventRules()
) -> DataFrame:
    """Check bronze events against the format, range and enumeration rules."""
    return event_accuracy_report(
        TableFolder(spark, source_dir).read(USER_EVENTS), rules
    )


def dq_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check null rates in the required event columns against their thresholds."""
    return completeness_report(TableFolder(spark, source_dir).read(USER_EVENTS))
