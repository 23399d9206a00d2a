"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from cartlake.functions.measures import distinct_estimate
from cartlake.operators.rows import aggregate_to_rows, union_labelled
from cartlake.sources import TableFolder
from cartlake.sources.inputs import STREAMED_TABLES


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null count, approximate distinct count, min, max and mean per column in one pass.

    Min, max and mean use the length for strings, 0 or 1 for booleans, and days or seconds since
    the Unix epoch for dates or timestamps.
    """

    def build_column_stats(field: StructField) -> dict[str, object]:
        value = F.col(field.name)
        numeric_value = _as_number(field).cast("double")
        return {
            "column_name": field.name,
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(value),
            "distinct_estimate": distinct_estimate(value),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
            "mean_value": F.avg(numeric_value),
        }

    return aggregate_to_rows(df, map(build_column_stats, df.schema))


def _as_number(field: StructField) -> Column:
    match field.dataType:
        case NumericType() | BooleanType():
            return F.col(field.name)
        case StringType():
            return F.length(field.name)
        case DateType():
            return F.unix_date(field.name)
        case TimestampType():
            return F.unix_seconds(field.name)
    return F.lit(None)


def dq_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the five main bronze tables."""
    source = TableFolder(spark, source_dir)
    profiles = {
        table.name: profile_columns(source.read(table)) for table in STREAMED_TABLES
    }
    return union_labelled("table_name", profiles)
