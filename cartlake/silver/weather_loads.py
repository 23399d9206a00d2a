"""Daily weather aggregates, updated incrementally with each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import INGESTION_TIME_COLUMN, WEATHER
from cartlake.sources.loads import load_by_month, get_load_month
from cartlake.sources.upsert import UpdatableTable

KEY_COLUMNS = ("location_id", "date")
ADDITIVE_COLUMNS = (
    "reading_count",
    "temperature_sum",
    "temperature_count",
    "delay_sum",
    "delay_count",
)

# Store sums and counts so that averages can be recomputed exactly when late readings arrive.
DAILY_WEATHER = Table(
    "silver_weather_daily",
    "silver",
    """location_id string, date date, reading_count bigint, temperature_sum double,
    temperature_count bigint, delay_sum bigint, delay_count bigint, months array<string>""",
    generated={
        "avg_temperature double": "try_divide(temperature_sum, temperature_count)",
        "delivery_delay_hours int": "int(try_divide(delay_sum, delay_count))",
        "load_count int": "size(months)",
        "last_load string": "array_max(months)",
    },
    partition_by=("date",),
    key=KEY_COLUMNS,
)


def apply_weather_load(warehouse: Warehouse, load_id: str, readings: DataFrame) -> bool:
    """Upsert a load's readings into the daily aggregates. Return False if already applied."""
    updates = readings.groupBy(
        "location_id", F.to_date("observation_time").alias("date")
    ).agg(
        F.count("*").alias("reading_count"),
        F.sum("temperature").alias("temperature_sum"),
        F.count("temperature").alias("temperature_count"),
        F.sum("data_delay_hours").alias("delay_sum"),
        F.count("data_delay_hours").alias("delay_count"),
        F.array(F.lit(get_load_month(load_id))).alias("months"),
    )
    return UpdatableTable(warehouse, DAILY_WEATHER).upsert(
        load_id, updates, _merge_partial_aggregates
    )


def _merge_partial_aggregates(parts: DataFrame) -> DataFrame:
    sums = (F.sum(column).alias(column) for column in ADDITIVE_COLUMNS)
    months = F.array_distinct(F.sort_array(F.flatten(F.collect_list("months"))))
    return parts.groupBy(*KEY_COLUMNS).agg(*sums, months.alias("months"))


def incremental_weather_impact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load readings by ingestion month, updating earlier dates with late-arriving data."""
    warehouse = Warehouse(spark, warehouse_dir)
    readings = TableFolder(spark, source_dir).read(WEATHER)
    load_by_month(
        warehouse,
        DAILY_WEATHER.name,
        readings,
        INGESTION_TIME_COLUMN,
        apply_weather_load,
    )
    return warehouse.read_or_empty(DAILY_WEATHER).select(
        *KEY_COLUMNS,
        "reading_count",
        "avg_temperature",
        "delivery_delay_hours",
        "load_count",
        "last_load"
    )
