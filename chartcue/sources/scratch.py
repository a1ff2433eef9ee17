"""Intermediate results: cached temp views, and tables in the shared scratch directory."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chartcue.sources.files import TemporaryFolder

SCRATCH_SETTING = "spark.checkpoint.dir"

# Scratch roots created by this process, keyed by (base directory, application ID).
_SCRATCH_ROOTS: dict[tuple[str, str], TemporaryFolder] = {}
_SCOPE: ContextVar[list[tuple[TemporaryFolder, str]] | None] = ContextVar(
    "scratch_scope", default=None
)


def _home(spark: SparkSession) -> TemporaryFolder:
    sc = spark.sparkContext
    base_dir = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SCRATCH_SETTING} to a folder that the whole cluster shares"
            )
        base_dir = tempfile.gettempdir()
    key = base_dir, sc.applicationId
    if key not in _SCRATCH_ROOTS:
        _SCRATCH_ROOTS[key] = TemporaryFolder(
            spark, base_dir, f"chartcue-{sc.applicationId}"
        )
    return _SCRATCH_ROOTS[key]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under `spark.checkpoint.dir`, accessible to all executors.

    The directory is deleted when the enclosing `scratch_scope` ends, or otherwise on application
    exit. Only local-mode sessions may fall back to the system temp directory.
    """
    scratch_root = _home(spark)
    name = f"{prefix}-{uuid.uuid4().hex}"
    if (scope := _SCOPE.get()) is not None:
        scope.append((scratch_root, name))
    return f"{scratch_root.location}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories this thread creates in the block on exit, even on failure.

    DataFrames that read from them must not be used afterwards. Also works as a decorator.
    """
    created_dirs: list[tuple[TemporaryFolder, str]] = []
    token = _SCOPE.set(created_dirs)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for scratch_root, name in created_dirs:
            scratch_root.release(name)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to a scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the context. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def stage_result(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Cache `df` and register it as the temp view `name` for the duration of the context.

    Any view of that name left by an interrupted run is dropped first. The new view and its cache
    are released on exit, even on failure.
    """
    catalog = df.sparkSession.catalog
    catalog.dropTempView(name)
    with cached(df):
        df.createOrReplaceTempView(name)
        try:
            yield df
        finally:
            catalog.dropTempView(name)
