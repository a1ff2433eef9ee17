"""Sorting, row numbering and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chartcue.functions.text import normalize_text
from chartcue.operators.joins import join_skew_aware
from chartcue.sources.scratch import materialize


def keep_max_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Keep the rows with the maximum non-null `column` per key, including ties.

    Spark also applies the rank limit before the shuffle, so only each partition's top-ranked rows
    for a key are shuffled to one task.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(column)))
    ranked = df.filter(F.isnotnull(column)).withColumn("_rank", rank)
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the latest `time_col` per key, deduplicated before ranking."""
    return keep_max_per_key(df.distinct(), keys, time_col)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, so a hot key sends `limit` rows per partition.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(key_window)).filter(
        F.col(rank_col) <= limit
    )


def top_one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. The result is deterministic only if `order_by` has no ties."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls first, ignoring case and trailing spaces in string columns."""
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    return df.orderBy(
        [normalize_text(name) if name in string_columns else name for name in columns]
    )


def number_rows(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Number all rows from 1 in `sort_rows` order, without moving them to a single partition.

    Each range partition is numbered locally, then offset by the row counts of the preceding ones.
    Range boundaries come from a random sample, so the partitions are materialized before reuse.
    """
    partitioned = materialize(
        sort_rows(df, columns).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    range_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last")
    )
    # One row per range, so this window needs no partitioning.
    cumulative_count = F.sum("rows").over(Window.orderBy("_range"))
    offsets = materialize(
        range_stats.select("_range", (cumulative_count - F.col("last")).alias("_shift"))
    )
    return join_skew_aware(partitioned, offsets, ["_range"]).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def rank_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Rank rows within non-null `keys` by `count_col`, descending. Ties share a rank.

    Only distinct counts are sorted. Counts that sum to n have at most sqrt(2n) distinct values.
    """
    frequencies = df.groupBy(*keys, count_col).agg(F.count("*").alias("_tied"))
    cumulative_count = F.sum("_tied").over(
        Window.partitionBy(*keys).orderBy(F.desc(count_col))
    )
    ranks = frequencies.select(
        *keys,
        count_col,
        (cumulative_count - F.col("_tied") + 1).cast("int").alias(rank_col)
    )
    return join_skew_aware(df, ranks, [*keys, count_col])
