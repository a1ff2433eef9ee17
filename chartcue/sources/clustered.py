"""Catalog tables bucketed by their join keys, so downstream joins avoid a shuffle."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.operators.joins import BUCKET_KEYS
from chartcue.sources.files import Folder


def read_clustered(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table and tag its bucket columns with metadata for `join_skew_aware`."""
    df = spark.table(table)
    bucket_keys = [
        column.name for column in spark.catalog.listColumns(table) if column.isBucket
    ]
    for key in bucket_keys:
        df = df.withMetadata(key, {BUCKET_KEYS: len(bucket_keys)})
    return df


def write_clustered(
    df: DataFrame,
    table: str,
    base_path: str,
    bucket_keys: Sequence[str],
    then_by: Sequence[str] = (),
    num_buckets: int | None = None,
) -> DataFrame:
    """Write `df` as `table`, bucketed by `bucket_keys` and sorted by those keys and `then_by`.

    Files are written to a new directory under `base_path`. An existing external table with the
    same name is replaced, but its files are not deleted.

    Args:
        num_buckets: Defaults to the session's number of shuffle partitions, which a join with an
            unbucketed side would use anyway.

    Returns:
        The written table, read back from the catalog.
    """
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType == "MANAGED"
    ):
        raise ValueError(
            f"{table} is a managed table, and replacing it would delete its files"
        )
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Use a full URI: the catalog would resolve a relative path against its warehouse directory.
    path = Folder(spark, f"{base_path}/{table}/{uuid.uuid4().hex}").uri
    (
        # Rebalancing by bucket writes one file per bucket, but splits skewed buckets across tasks.
        df.withColumn("_bucket", F.pmod(F.hash(*bucket_keys), F.lit(num_buckets)))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
        .write.bucketBy(num_buckets, *bucket_keys)
        .sortBy(*bucket_keys, *then_by)
        .saveAsTable(table, "parquet", "overwrite", path=path)
    )
    return read_clustered(spark, table)
