"""Validation of incoming tables against the schemas their consumers expect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.operators.rows import aggregate_to_rows, union_labelled
from cartlake.sources import TableFolder
from cartlake.sources.inputs import USER_EVENTS, USER_POSTS, USER_SESSIONS

# The schemas published to consumers. The source schemas have since drifted.
PUBLISHED_SCHEMAS = {
    USER_EVENTS: """event_id string, user_id string, event_type string, product_id string,
        event_timestamp timestamp, ingestion_timestamp timestamp""",
    USER_POSTS: """post_id int, user_id int, title string, created_timestamp timestamp,
        ingestion_timestamp timestamp""",
    USER_SESSIONS: """session_id string, user_id string, duration_minutes int, page_views int,
        converted boolean, session_start timestamp, ingestion_timestamp timestamp,
        source_system string, session_quality string""",
}

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def compare_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return a schema diff with one row per expected or actual column, ignoring order and nullability.

    For integer columns that are wider than expected, ``unfit_rows`` counts the values that would
    overflow the expected type. Zero means the mismatch is harmless so far.
    """
    expected_types = {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    actual_types = dict(df.dtypes)
    records = (
        {
            "column_name": name,
            "expected_type": F.lit(expected_types.get(name)).cast("string"),
            "actual_type": F.lit(actual_types.get(name)).cast("string"),
            "status": _column_status(expected_types.get(name), actual_types.get(name)),
            "unfit_rows": _count_overflow_rows(
                name, expected_types.get(name), actual_types.get(name)
            ),
            "schema_match": expected_types == actual_types,
        }
        for name in expected_types | actual_types
    )
    return aggregate_to_rows(df, records)


def _column_status(expected_type: str | None, actual_type: str | None) -> str:
    if actual_type is None:
        return "missing"
    if expected_type is None:
        return "unexpected"
    return "ok" if expected_type == actual_type else "type_mismatch"


def _count_overflow_rows(
    name: str, expected_type: str | None, actual_type: str | None
) -> Column:
    if (
        expected_type in INTEGER_BITS
        and INTEGER_BITS.get(actual_type, 0) > INTEGER_BITS[expected_type]
    ):
        limit = 2 ** (INTEGER_BITS[expected_type] - 1)
        return F.count_if(~F.col(name).between(-limit, limit - 1))
    return F.lit(None).cast("bigint")


def dq_schema_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate incoming tables against their published schemas, column by column."""
    source = TableFolder(spark, source_dir)
    reports = {
        table.name: compare_schema(
            source.read_as_stored(table), StructType.fromDDL(ddl)
        )
        for table, ddl in PUBLISHED_SCHEMAS.items()
    }
    return union_labelled("table_name", reports)
