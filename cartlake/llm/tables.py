"""Input tables for the training-data queries."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources import Table, TableFolder

DOCUMENTS = Table(
    "documents",
    "bronze",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", "bronze", "page_id bigint, url string, html string")
BENCHMARK = Table("benchmark", "bronze", "item_id bigint, text string")
LABELS = Table("labels", "bronze", "doc_id bigint, quality int, toxic int")


def read(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read a table with its stored schema, so that corpus-specific columns are preserved."""
    return TableFolder(spark, source_dir).read_as_stored(table)
