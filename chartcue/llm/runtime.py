"""Spark helpers for the operators: Arrow UDF execution, staging tables and skew-aware joins."""

import ctypes
import sys
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.operators.joins import join_skew_aware
from chartcue.sources.scratch import scratch_folder

_LOW_RESOURCE_CONF = {
    # Shuffle files are not needed once a table is written, and can be larger than the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch sent to Python is copied several times, and every copy is off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}
_SHIP_LIBRARY_LOCK = threading.Lock()

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    package_dir = Path(__file__).parent.parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "library", f"{package_dir.name}.zip"
    )
    with _SHIP_LIBRARY_LOCK:
        # A package imported from an archive was already shipped by `spark-submit --py-files`.
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module_path in sorted(package_dir.rglob("*.py")):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))


def _release_memory() -> None:
    """Return freed memory to the OS, so a reused Python worker does not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package to the executors first."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each group with `applyInArrow`, assigning groups to partitions round-robin.

    Groups must be bounded in size, and `key` must number them from 0.
    """
    ship_library(df.sparkSession)
    grouped = df.repartitionById(get_shuffle_partitions(df.sparkSession), key).groupBy(
        key
    )
    return grouped.applyInArrow(lambda group: pa.table(func(group)), schema)


def with_computed_columns(
    df: DataFrame,
    func: Callable[[Iterator], Iterator[dict]],
    schema: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Add the columns in `schema`, computed from `input_cols`. Only those are sent to Python.

    Args:
        func: Takes a partition's batches, each an array or, for multiple inputs, a tuple of arrays.
            Yields dicts of output columns in batches of any size, with one result per input row,
            in input order.
    """
    ship_library(df.sparkSession)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in func(batches):
            yield pa.record_batch(columns).to_struct_array()
        _release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    udf = F.arrow_udf(compute, schema).asNondeterministic()
    struct_col = temp_column_name("result")
    udf_df = df.withColumn(struct_col, udf(*input_cols))
    fields = udf_df.schema[struct_col].dataType.names
    return udf_df.withColumns({name: F.col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


@contextmanager
def frugal_jobs(spark: SparkSession) -> Iterator[None]:
    """Apply settings that reduce memory and disk usage, restoring the session config on exit."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_CONF}
    try:
        for name, value in _LOW_RESOURCE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory as zstd-compressed Parquet and read it back.

    The result survives executor loss. Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    staging_dir = scratch_folder(spark, "stage")
    with frugal_jobs(spark):
        df.write.parquet(staging_dir, compression="zstd")
    return spark.read.schema(df.schema).parquet(staging_dir)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_groups(spark: SparkSession, num_items: int, max_group_size: int) -> int:
    """Return a group count large enough for at most `max_group_size` items per group.

    The count is a multiple of the shuffle partition count, so groups divide evenly among tasks.
    """
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * (num_items // (num_partitions * max_group_size) + 1)


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def composite_key(*parts: Column | str) -> Column:
    """Combine multiple columns into a single null-safe join key."""
    columns = [F.col(part) if isinstance(part, str) else part for part in parts]
    return F.struct(*(column.alias(f"part{i}") for i, column in enumerate(columns)))


def left_join_lookup(docs: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join `docs` to `lookup`, whose first column must be a unique join key.

    `key` may be skewed in `docs`; adaptive query execution splits hot keys across tasks.
    """
    key_col = temp_column_name("key")
    new_cols = lookup.columns[1:]
    keyed = docs.withColumn(key_col, key).drop(*new_cols)
    return join_skew_aware(
        keyed, lookup.toDF(key_col, *new_cols), [key_col], "left"
    ).drop(key_col)


def filter_and_deduplicate(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Semi-join `docs` to the single-column `keys_df` and deduplicate on `key`."""
    key_col = temp_column_name("key")
    matched_df = docs.withColumn(key_col, key).join(
        keys_df.toDF(key_col), key_col, "left_semi"
    )
    return matched_df.dropDuplicates([key_col]).drop(key_col)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(_column_to_list(column) for column in batch.columns))


def _column_to_list(column: pa.Array) -> list:
    # Converting via NumPy is several times faster, but would turn nulls into NaN floats.
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def iter_chunks(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, flushing each once its total size reaches `limit`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size_fn: Callable[[tuple], int] = len
) -> Batches:
    """Convert tuples to Arrow batches of bounded size. Pass `size_fn` if rows hold large values."""
    for chunk in iter_chunks(rows, size_fn, 1 << 18):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
