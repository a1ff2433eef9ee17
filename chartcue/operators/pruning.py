"""Pre-shuffle pruning of rows in a large table that cannot match a set of join keys."""

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter is sent to every executor, so cap it at this many 64-bit words (16 MB).
_MAX_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 32
_MAX_RANGES = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose integer `column` is definitely not in the materialized `keys_df`.

    Apply this before joining to `keys_df`. If `keys_df` can be broadcast, the join needs no
    shuffle, so this only adds a range predicate for data skipping when `df` is large. Otherwise it
    builds a size-capped Bloom filter and applies it at the scan. Too many keys only increase the
    false positives that reach the join.
    """
    if fits_broadcast(keys_df):
        return (
            df
            if fits_broadcast(df)
            else df.filter(build_range_predicate(keys_df, column))
        )
    num_words = min(keys_df.count() * _BITS_PER_KEY // 64 + 1, _MAX_FILTER_WORDS)
    word_index = F.pmod(F.xxhash64(column), F.lit(num_words))
    # `shiftleft` uses only the low six bits of the shift amount.
    bit_mask = F.expr(
        f"shiftleft(1L, hash({column})) | shiftleft(1L, hash({column}) >> 6)"
    )
    word_indices, word_values = (
        keys_df.groupBy(word_index).agg(F.bit_or(bit_mask)).toArrow()
    )
    bloom = np.zeros(num_words, np.int64)
    bloom[word_indices.to_numpy()] = word_values.to_numpy()
    bloom_table = pa.table({"bloom": pa.ListArray.from_arrays([0, num_words], bloom)})
    bloom_subquery = df.sparkSession.createDataFrame(bloom_table).scalar()
    return df.filter(
        F.get(bloom_subquery, word_index.cast("int")).bitwiseAND(bit_mask) == bit_mask
    )


def build_range_predicate(keys_df: DataFrame, column: str) -> Column:
    """Build a data-skipping predicate of a few ranges covering all values of an integer column.

    For data sorted by the column, the scan skips files, row groups and pages outside those ranges.
    """
    min_key, max_key = keys_df.agg(F.min(column), F.max(column)).first()
    if min_key is None:
        return F.lit(False)
    width = (max_key - min_key) // _MAX_RANGES + 1
    ranges = keys_df.groupBy(F.expr(f"{column} div {width}")).agg(
        F.min(column), F.max(column)
    )
    return reduce(
        operator.or_, (F.col(column).between(*row[1:]) for row in ranges.collect())
    )
