"""Read source tables and validate them against their declared schemas.

A source is either a directory with one Parquet file or directory `<table>.parquet` per table, or
`catalog:<database>` for tables in the session's catalog.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.sources.clustered import read_clustered
from chartcue.sources.drift import (
    find_drifted_file,
    with_sentinel_defaults,
    fail_on_missing_columns,
)
from chartcue.sources.files import Folder
from chartcue.sources.schemas import SOURCE_SCHEMAS

CATALOG_PREFIX = "catalog:"
# Optional partition column of the change log: the date of `history_at`.
DAY_PARTITION = "history_date"

Tables = dict[str, DataFrame]


class SchemaError(ValueError):
    """A source table is missing a declared column or has a type mismatch."""


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate `df` against the schema of table `name` and select only the declared columns.

    Raises:
        SchemaError: If any column is missing or has the wrong type. The message lists them all.
    """
    expected_schema = SOURCE_SCHEMAS[name]
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{name}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{name}.{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError("; ".join(errors))
    return (
        df if df.columns == expected_schema.names else df.select(*expected_schema.names)
    )


def _catalog_name(source: str, name: str) -> str:
    return f"{source.removeprefix(CATALOG_PREFIX)}.{name}"


def require_source(spark: SparkSession, source: str) -> None:
    """Raise FileNotFoundError unless `source` is a directory of tables or a catalog database."""
    if source.startswith(CATALOG_PREFIX):
        exists = spark.catalog.databaseExists(source.removeprefix(CATALOG_PREFIX))
    else:
        exists = bool(Folder(spark, source).find("*.parquet"))
    if not exists:
        raise FileNotFoundError(f"there are no source tables in {source}")


def _filter_day_partitions(df: DataFrame, days: Sequence[date] | None) -> DataFrame:
    if days is None or DAY_PARTITION not in df.columns:
        return df
    return df.filter(F.col(DAY_PARTITION).between(min(days), max(days)))


def _validate_file_schemas(
    spark: SparkSession, path: str, name: str, days: Sequence[date] | None
) -> None:
    sentinel_df = spark.read.schema(
        with_sentinel_defaults(SOURCE_SCHEMAS[name])
    ).parquet(path)
    if drifted_uri := find_drifted_file(_filter_day_partitions(sentinel_df, days)):
        try:
            enforce_schema(spark.read.parquet(unquote(drifted_uri)), name)
        except SchemaError as exc:
            raise SchemaError(f"{exc} in {drifted_uri}") from None


def scan_table(
    spark: SparkSession, source: str, name: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read a source table, validating each of its files against the declared schema.

    Args:
        days: The dates whose changes are needed. If the table is partitioned by `history_date`,
            partitions outside their range are pruned, so they are neither validated nor read.
    """
    if str(source).startswith(CATALOG_PREFIX):
        return enforce_schema(
            _filter_day_partitions(
                read_clustered(spark, _catalog_name(source, name)), days
            ),
            name,
        )
    path = f"{source}/{name}.parquet"
    df = enforce_schema(_filter_day_partitions(spark.read.parquet(path), days), name)
    # Count in the JVM to avoid transferring every file name to Python.
    if len(df._jdf.inputFiles()) > 1:
        _validate_file_schemas(spark, path, name, days)
    return df


def read_tables(
    spark: SparkSession, source: str, *names: str, days: Sequence[date] | None = None
) -> Tables:
    """Run `scan_table` concurrently for the named tables, or for all twelve by default."""
    table_names = list(dict.fromkeys(names or SOURCE_SCHEMAS))

    @inheritable_thread_target(spark)
    def scan(name: str) -> DataFrame:
        return scan_table(spark, source, name, days)

    with ThreadPoolExecutor(len(table_names)) as pool:
        return dict(zip(table_names, pool.map(scan, table_names)))


def stream_table(
    spark: SparkSession, source: str, name: str, batch_bytes: int
) -> DataFrame:
    """Read a source table as a file stream, with about `batch_bytes` per micro-batch.

    A file with a missing column or type mismatch fails the stream before its batch is committed.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    # By default Spark skips files over a week older than the newest, which would drop late data.
    reader = reader.option("maxFileAge", "36500d")
    if str(source).startswith(CATALOG_PREFIX):
        return enforce_schema(reader.table(_catalog_name(source, name)), name)
    schema = enforce_schema(spark.read.parquet(f"{source}/{name}.parquet"), name).schema
    # The braces make the path a glob, so the stream accepts a single file as well as a directory.
    sentinel_df = reader.schema(with_sentinel_defaults(schema)).parquet(
        f"{source}/{{{name}.parquet}}"
    )
    return fail_on_missing_columns(sentinel_df, name)
