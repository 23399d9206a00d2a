"""Batch and streaming reads from a directory of tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartlake.session import configure_session
from cartlake.sources.files import HadoopFileSystem
from cartlake.sources.local_rows import create_local_df
from cartlake.sources.swap import FileSwap
from cartlake.sources.table import (
    BATCH_ID,
    ORIGIN_BATCH,
    Table,
    partition_folder,
    partition_values,
)

FILE_FORMATS = ("parquet", "orc")
# Spark config key for the file format of tables whose paths have no format extension.
FORMAT_SETTING = "spark.cartlake.format"

BATCH_BYTES_PER_CORE = 256 * 2**20


class TableFolder:
    """A directory of tables, each a file or subdirectory named ``NAME`` or ``NAME.FORMAT``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.files = HadoopFileSystem(spark)
        self.root = self.files.absolute(root)
        self.file_format = spark.conf.get(FORMAT_SETTING, FILE_FORMATS[0])
        if self.file_format not in FILE_FORMATS:
            raise ValueError(f"{FORMAT_SETTING} must be one of {FILE_FORMATS}")

    @property
    def batch_bytes(self) -> int:
        """Target input size of a micro-batch in bytes, scaled to the cluster's parallelism."""
        return BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism

    def location(self, table: Table) -> str:
        path = f"{self.root}/{table.name}"
        return next(
            filter(self.files.exists, (f"{path}.{ext}" for ext in FILE_FORMATS)), path
        )

    def exists(self, table: Table) -> bool:
        return self.files.exists(self.location(table))

    def partition_values(self, table: Table) -> list[str]:
        """Return the non-null values of the first partition column, parsed from directory names."""
        return partition_values(self.files.children(self.location(table)))

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. Raise an error if it does not exist."""
        return self._load(table).select(table.schema.names)

    def read_files(self, table: Table) -> DataFrame:
        """Read the table with each row's source file path (``_path``) and size (``_bytes``)."""
        file_path = F.col("_metadata.file_path").alias("_path")
        file_size = F.col("_metadata.file_size").alias("_bytes")
        return self._load(table).select(*table.schema.names, file_path, file_size)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return (
            self.read(table)
            if self.exists(table)
            else create_local_df(self.spark, [], table.schema)
        )

    def read_partitions(self, table: Table, values: Iterable[object]) -> DataFrame:
        """Read the partitions whose first partition column is in ``values`` (dates or numbers).

        A filter would also prune the other partitions, but only after listing all their files,
        which is too expensive to repeat every micro-batch once a table has years of history.
        """
        path = self.location(table)
        partition_names = {
            partition_folder(table.partition_by[0], value) for value in values
        }
        partition_dirs = [f"{path}/{name}" for name in sorted(partition_names)]
        existing_dirs = list(filter(self.files.exists, partition_dirs))
        if not existing_dirs:
            return create_local_df(self.spark, [], table.schema)
        return self._load(table, existing_dirs).select(table.schema.names)

    def read_new_batch(self, table: Table, batch_id: int) -> DataFrame:
        """Read an uncompacted batch directly from its partition directories.

        A filter would list and scan the whole table, since compacted files can contain any batch.
        """
        globs = [partition_folder(column, "*") for column in table.partition_by[:-1]]
        pattern = "/".join(
            [self.location(table), *globs, partition_folder(BATCH_ID, batch_id)]
        )
        batch_dirs = self.files.matching(pattern)
        if not batch_dirs:
            return create_local_df(self.spark, [], table.schema)
        return self._load(table, batch_dirs).select(table.schema.names)

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        path = self.location(table)
        return self.spark.read.load(path, self._format_of(path))

    def stream(self, table: Table, *, whole_backlog: bool = False) -> DataFrame:
        """Stream the table, limited to ``batch_bytes`` per micro-batch unless ``whole_backlog``."""
        path = self.location(table)
        reader = self.spark.readStream.format(self._format_of(path)).schema(
            table.schema
        )
        if not whole_backlog:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        if self.files.is_file(path):
            # The file source only accepts directories and globs; braces make the file name a glob.
            directory, name = path.rsplit("/", 1)
            path = f"{directory}/{{{name}}}"
        return reader.load(path).select(table.schema.names)

    def _load(self, table: Table, subdirs: Sequence[str] = ()) -> DataFrame:
        """Load the rows as originally written, even after a completed or interrupted compaction."""
        path, schema = self.location(table), table.schema
        if is_batched := BATCH_ID in table.partition_by:
            schema = StructType([*schema, StructField(ORIGIN_BATCH, LongType())])
        options = {"basePath": path} if subdirs else {}
        df = self.spark.read.load(
            subdirs or path, self._format_of(path), schema, **options
        )
        if excluded := FileSwap(self.files, path).surplus():
            rel_path = F.substring_index(
                "_metadata.file_path", "/", -1 - excluded[0].count("/")
            )
            df = df.filter(~rel_path.isin(excluded))
        return (
            df.withColumn(BATCH_ID, F.coalesce(ORIGIN_BATCH, BATCH_ID))
            if is_batched
            else df
        )

    def _format_of(self, path: str) -> str:
        suffix = path.rpartition(".")[2]
        return suffix if suffix in FILE_FORMATS else self.file_format
