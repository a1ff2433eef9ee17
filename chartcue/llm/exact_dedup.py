"""Skew-resistant exact deduplication using salted aggregation and only built-in Spark operations.

Duplicates are aggregated in three stages: within each task, per salted digest group, and globally
across salts. Every stage includes the full text in the grouping key, so the digest is used for
partitioning but never determines equality. Regardless of how many duplicates a text has, each task
shuffles one row for it, and at most `salts` rows reach the final aggregation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartcue.llm.runtime import (
    left_join_lookup,
    composite_key,
    doc_id,
    temp_column_name,
    filter_and_deduplicate,
    materialize,
    text_or_empty,
)

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of a UTF-8 string or binary column."""
    return F.sha2(text, 256)


def _group_key(digest: Column, text: Column, has_collision: Column) -> Column:
    """Build a unique group key from the digest, appending the text on a hash collision."""
    return F.when(has_collision, F.concat_ws(" ", digest, text)).otherwise(digest)


def _build_duplicate_groups(docs: DataFrame, salts: int, digest: Digest) -> DataFrame:
    """Return one row per distinct text, including the text in the key only on a hash collision."""
    text = text_or_empty()
    # All rows in a task share a salt, so partial aggregation emits one row per text per task.
    salt = F.spark_partition_id() % salts
    salted_groups = (
        docs.select(doc_id(), text, digest(text).alias("digest"), salt.alias("salt"))
        .groupBy("digest", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .withColumn("collided", F.count("*").over(Window.partitionBy("digest")) > 1)
    )
    key = _group_key(F.col("digest"), F.col("text"), F.col("collided"))
    return groups.select(
        key.alias("key"), "keep_id", "group_size", "digest", "collided"
    )


def mark_exact_duplicates(
    docs: DataFrame, salts: int = 256, digest: Digest = sha256
) -> DataFrame:
    """Add the `keep_id` (highest ID among identical texts), `group_size` and `kept` columns.

    Texts are compared in full without normalization, and null is treated as an empty string. Fully
    duplicated rows each count toward `group_size` and receive the same values. A row with a null
    ID is kept only if every ID in its group is null.

    Args:
        salts: Number of salt buckets used to spread the duplicates of one text across tasks.
        digest: Function that hashes a text column to a string without spaces. Collisions affect
            performance but not correctness.
    """
    groups = materialize(_build_duplicate_groups(docs, salts, digest))
    text = text_or_empty()
    collision_col = temp_column_name("collided")
    join_key = digest(text)
    collisions = groups.filter("collided").select(
        "digest", F.col("collided").alias(collision_col)
    )
    if not collisions.isEmpty():
        docs = left_join_lookup(docs, join_key, materialize(collisions.distinct()))
        join_key = _group_key(join_key, text, F.col(collision_col))
    joined = left_join_lookup(
        docs, join_key, groups.select("key", "keep_id", "group_size")
    ).drop(collision_col)
    return joined.withColumn("kept", doc_id().eqNullSafe(F.col("keep_id")))


def drop_exact_duplicates(docs: DataFrame, salts: int = 256) -> DataFrame:
    """Deduplicate by text, retaining the row that `mark_exact_duplicates` marks as kept.

    Input columns are preserved. If the retained row is itself duplicated, it is returned only once.
    """
    rows_to_keep = materialize(
        _build_duplicate_groups(docs, salts, sha256).select("keep_id", "digest")
    )
    join_key = composite_key(doc_id(), sha256(text_or_empty()))
    return filter_and_deduplicate(
        docs, join_key, rows_to_keep.select(composite_key("keep_id", "digest"))
    )
