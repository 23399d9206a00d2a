"""Helpers for running NumPy code in Spark tasks and materializing intermediate results."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import count, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.llm.arrays import lengths_to_offsets, run_starts
from cartlake.session import configure_session
from cartlake.sources.files import HadoopFileSystem
from cartlake.sources.scratch import (
    temporary_scratch_folder,
    materialize,
    create_scratch_folder,
)

type Columns = Mapping[str, pa.Array | np.ndarray | Sequence]
type Store = Callable[[DataFrame], DataFrame]

# Bytes of text that NumPy processes at once. Intermediate arrays use about 30 times as much memory.
SLICE_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Size in bits of the Bloom filter used by ``prefilter_by_keys``.
_FILTER_BITS = 2**24

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size and distribute this package to the Python workers."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        configure_session(spark).conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext not in _initialized_contexts and package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = create_scratch_folder(spark)
        path = f"{folder}/{folder.rpartition('/')[2]}.zip"
        HadoopFileSystem(spark).write_bytes(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(HadoopFileSystem(spark).absolute(path))
        _initialized_contexts.add(spark.sparkContext)
    return spark


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``stage`` function whose output is valid only in the block and deleted on exit."""
    with temporary_scratch_folder(spark) as folder:
        counter = count()
        yield lambda rows: stage(rows, f"{folder}/{next(counter)}")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def seeded_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows, ordered deterministically by a hash of their values and ``seed``."""
    return rows.orderBy(F.xxhash64(F.lit(seed), *rows.columns)).limit(size)


def seeded_sample_predicate(key: Column | str, fraction: float, seed: int) -> Column:
    """Match about ``fraction`` of all keys, to downsample a large table before ``seeded_sample``."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) < fraction * 2**53


def prefilter_by_keys(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in ``wanted``, plus false positives, without shuffling ``rows``.

    Prunes wide rows before a join. The Bloom filter has a fixed size regardless of the key count.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(_FILTER_BITS))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    index_col = unique_column_name(rows, "place")
    bits_col = unique_column_name(rows, "bits")
    bloom_filter = wanted.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    is_set = (word_index == F.col(index_col)) & (
        F.col(bits_col).bitwiseAND(bit_mask) != 0
    )
    return rows.join(F.broadcast(bloom_filter), is_set, "left_semi")


def slice_by_bytes(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``size`` bytes over a string or binary array. No value is split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(run_starts(byte_offsets // size)).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(values)]))


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Columns],
    inputs: Sequence[Column | str],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``output_ddl`` columns using an Arrow UDF, replacing any with the same names.

    ``compute`` receives one Arrow array per input, the first of which holds about ``slice_bytes``
    of string or binary data, and returns one value per row for each new column. All other columns
    stay in the JVM.
    """
    prepare_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        _freeze_worker_gc()
        chunks = (
            _to_record_batch(
                compute(*(column[row_slice] for column in columns)), arrow_schema
            ).to_struct_array()
            for row_slice in slice_by_bytes(columns[0], slice_bytes)
        )
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it in every filter on its result.
    compute_udf = F.arrow_udf(compute_batch, spark_schema).asNondeterministic()
    result_col = unique_column_name(rows, "annotation")
    while result_col in spark_schema.names:
        result_col = unique_column_name(rows, f"_{result_col}")
    return (
        rows.withColumn(result_col, compute_udf(*inputs))
        .withColumns({name: F.col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def map_batches(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Iterable[Columns]], result: str
) -> DataFrame:
    """Map each Arrow batch to any number of rows with the DDL schema ``result``."""
    prepare_session(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(result))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        for batch in filter(len, batches):
            yield from (_to_record_batch(columns, schema) for columns in compute(batch))
        # Workers are reused across tasks and would otherwise retain their largest batch's memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return rows.mapInArrow(process_batches, result)


def map_groups(
    rows: DataFrame, key: str, compute: Callable[[pa.Table], Columns], result: str
) -> DataFrame:
    """Like ``map_batches``, but per ``key`` group. The caller must bound the group size."""
    prepare_session(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(result))

    def process_group(group: pa.Table) -> pa.Table:
        _freeze_worker_gc()
        return pa.Table.from_batches([_to_record_batch(compute(group), schema)])

    return rows.groupBy(key).applyInArrow(process_group, result)


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from the garbage collection that runs after every task."""
    gc.freeze()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values := columns[field.name], pa.Array)
            else pa.array(values, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
