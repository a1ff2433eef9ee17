"""Joins and lookups. Null keys never match.

This module uses no broadcast hints. Spark broadcasts a side only when its size is below
`spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise.
"""

import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcue.functions.codes import decode_code
from chartcue.operators.filters import filter_between
from chartcue.operators.pruning import fits_broadcast, apply_bloom_filter

# Metadata key set on each bucketing column of a table. Its value is the number of such columns.
BUCKET_KEYS = "bucket_keys"


def join_skew_aware(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from the join's own
    shuffle and the next step does not reuse that partitioning. It therefore silently skips the most
    common patterns: joining rows to their own aggregate, or aggregating by the join key afterwards.
    Adding a hash of the keys to the condition matches the same rows, but gives the join its own
    partitioning. The hash is salted with the join's columns, so chained joins do not share one.

    Inner joins can be split on either side. Other join types can be split only on the left, so
    `right` should then have few rows per key. Spark measures skew in compressed bytes and so
    underestimates duplicate rows; deduplicate first wherever the result allows it.

    If either side is bucketed by exactly these keys, this falls back to a plain join to avoid
    shuffling that side. If both sides are unique on their keys, use a plain join instead.

    Args:
        keys: Column names shared by both sides, or a mapping of left names to right names. Only
            the left key columns are returned.
        how: "inner", "left", "left_semi" or "left_anti".
        where: An additional join condition.
    """
    key_mapping = (
        dict(keys) if isinstance(keys, Mapping) else {key: key for key in keys}
    )
    for left_key, right_key in key_mapping.items():
        key_types = left.schema[left_key].dataType, right.schema[right_key].dataType
        if len({data_type.simpleString() for data_type in key_types}) > 1:
            raise TypeError(
                f"join keys {left_key} and {right_key} have different types"
            )

    right_aliases = {
        right_key: f"_right_{right_key}" for right_key in key_mapping.values()
    }
    salt = zlib.crc32(repr((left.columns, right.columns, how)).encode())
    expr_pairs = list(
        zip(_with_hash(key_mapping, salt), _with_hash(right_aliases.values(), salt))
    )
    if _is_bucketed(left, list(key_mapping)) or _is_bucketed(
        right, list(right_aliases)
    ):
        expr_pairs.pop()
    keys_match = F.expr(
        " AND ".join(
            f"{left_expr} = {right_expr}" for left_expr, right_expr in expr_pairs
        )
    )
    condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _is_bucketed(df: DataFrame, keys: Sequence[str]) -> bool:
    return all(df.schema[key].metadata.get(BUCKET_KEYS) == len(keys) for key in keys)


def _with_hash(columns: Iterable[str], salt: int) -> list[str]:
    quoted = [f"`{column}`" for column in columns]
    return [*quoted, f"hash({salt}, {', '.join(quoted)})"]


def join_by_first_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on all `keys`, partitioning only by the first, which must not be skewed.

    Joins, windows and aggregates that have only that key in common can then share one shuffle.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    partition_key, *other_keys = keys
    condition = F.col(partition_key) == F.col(right_aliases[partition_key])
    for key in other_keys:
        # Use `between` because Spark would partition by every key in an equality predicate.
        condition &= F.col(key).between(
            F.col(right_aliases[key]), F.col(right_aliases[key])
        )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_semi(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys occur in `other`, which may contain duplicate keys."""
    return join_skew_aware(df, other.select(*keys).distinct(), keys, "left_semi")


def semi_join_pruned(df: DataFrame, materialized: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to a materialized one, pruning most non-matches before the shuffle."""
    keys_df = materialized.select(key)
    lookup = keys_df if fits_broadcast(keys_df) else keys_df.distinct()
    return join_skew_aware(
        apply_bloom_filter(df, keys_df, key), lookup, [key], "left_semi"
    )


def prefilter_by_keys(df: DataFrame, materialized: DataFrame, key: str) -> DataFrame:
    """Approximate `semi_join_pruned` without shuffling `df`. A later join must drop false positives."""
    keys_df = materialized.select(key)
    return (
        semi_join_pruned(df, keys_df, key)
        if fits_broadcast(keys_df)
        else apply_bloom_filter(df, keys_df, key)
    )


def join_anti(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys do not occur in `other`."""
    return join_skew_aware(df, other.select(*keys).distinct(), keys, "left_anti")


def join_remapped_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    column: str,
    mapping: Mapping[int, int],
) -> DataFrame:
    """Inner join on `keys` and `column`, after applying `mapping` to `column` on the right side."""
    remapped = right.withColumn(
        column, decode_code(F.col(column), mapping, F.col(column))
    )
    return join_skew_aware(left, remapped, [*keys, column])


def join_time_window(
    entities: DataFrame,
    log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: Column,
    end: Column,
) -> DataFrame:
    """Join each entity to its log rows with `time_col` between `start` and `end`, inclusive."""
    return join_skew_aware(filter_between(log, time_col, start, end), entities, keys)


def join_left_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Left join the lookup rows that satisfy `where`. Unmatched rows get nulls."""
    return join_skew_aware(
        df, lookup if where is None else lookup.filter(where), keys, "left"
    )


def join_role(
    df: DataFrame,
    dimension: DataFrame,
    foreign_key: str,
    key: str,
    role: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join a role-playing dimension, renaming its columns to `<role>_<column>`.

    `where` is an additional join condition and must use the renamed dimension columns.
    """
    aliases = {
        column: f"{role}_{column}" for column in dimension.columns if column != key
    }
    return join_skew_aware(
        df, dimension.withColumnsRenamed(aliases), {foreign_key: key}, how, where
    )


def mark_membership(
    df: DataFrame, column: str, members: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether `column` occurs in the single-column `members`.

    Every row is kept exactly once. For null values the flag is false, never null.
    """
    flagged = members.toDF(column).distinct().withColumn(flag_col, F.lit(True))
    return join_left_lookup(df, flagged, [column]).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def min_per_key(detail: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the minimum non-null `value` per key, which is deterministic for any row order."""
    return detail.groupBy(*keys).agg(F.min(value).alias(value))


def lookup_first(
    df: DataFrame,
    detail: DataFrame,
    keys: Sequence[str],
    value: str,
    default: str | None = None,
    unique: bool = False,
) -> DataFrame:
    """Add the minimum `value` among each row's detail rows, or `default` if there is none.

    Args:
        unique: Whether `df` is unique on `keys`. If so, there are no hot keys and the join can
            reuse the aggregate's shuffle.
    """
    min_values = min_per_key(detail, keys, value)
    joined = (
        df.join(min_values, list(keys), "left")
        if unique
        else join_left_lookup(df, min_values, keys)
    )
    return (
        joined
        if default is None
        else joined.withColumn(value, F.coalesce(value, F.lit(default)))
    )


def lookup_via_bridge(
    df: DataFrame,
    bridge: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    link: Sequence[str],
    value: str,
    default: str | None = None,
    unique: bool = False,
) -> DataFrame:
    """Apply `lookup_first` to values joined through a bridge table.

    Both tables are deduplicated before the join, so repeated `link` keys do not cause fan-out.
    """
    distinct_links = bridge.select(*dict.fromkeys([*keys, *link])).distinct()
    detail = join_skew_aware(distinct_links, min_per_key(values, link, value), link)
    return lookup_first(df, detail, keys, value, default, unique)


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with `surplus` as the count in `after` minus `before`."""
    signed = after.withColumn("sign", F.lit(1)).unionByName(
        before.withColumn("sign", F.lit(-1))
    )
    return (
        signed.groupBy(*after.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )


def group_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the maximum non-null value of `column` in each group."""
    return df.groupBy(*keys).agg(F.max(column).alias(column))


def join_back_max(
    df: DataFrame, group_keys: Sequence[str], join_keys: Sequence[str], column: str
) -> DataFrame:
    """Keep the rows whose `column` equals the maximum of any group with the same `join_keys`."""
    return join_semi(df, group_max(df, group_keys, column), [*join_keys, column])
