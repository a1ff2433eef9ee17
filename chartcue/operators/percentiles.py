"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartcue.operators.joins import join_skew_aware
from chartcue.sources.scratch import materialize

_BINS_PER_DOUBLING = 256


def _bin_index(value: Column) -> Column:
    """Map a value to an order-preserving logarithmic bin, each about 0.25% wide."""
    return (
        F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * _BINS_PER_DOUBLING)
    ).cast("int")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated percentiles of `value_col` for each group of non-null `keys`.

    Spark's built-in `percentile` holds all of a group's values in one task's memory. This uses a
    histogram to find the bins containing the target positions, and sorts only the distinct values
    in those bins. Values must be finite. `df` is read twice.

    Args:
        fractions: A mapping of output column names to percentiles, as fractions from 0 to 1.
    """
    values = df.select(*keys, F.col(value_col).cast("double").alias("_value")).dropna()
    values = values.withColumn("_bin", _bin_index(F.col("_value")))

    def get_position(fraction: float) -> Column:
        return (F.col("_total") - 1) * fraction

    def contains_position(position: Column) -> Column:
        return (F.col("_before") <= position) & (
            position < F.col("_before") + F.col("_rows")
        )

    key_window = Window.partitionBy(*keys)
    target_positions = [
        round_fn(get_position(fraction))
        for fraction in fractions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_bins = materialize(
        values.groupBy(*keys, "_bin")
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before", F.sum("_rows").over(key_window.orderBy("_bin")) - F.col("_rows")
        )
        .withColumn("_total", F.sum("_rows").over(key_window))
        .filter(F.exists(F.array(*target_positions), contains_position))
        .drop("_rows")
    )

    bin_window = Window.partitionBy(*keys, "_bin").orderBy("_value")
    ranked_values = (
        join_skew_aware(values, target_bins, [*keys, "_bin"])
        .groupBy(*keys, "_bin", "_before", "_total", "_value")
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.col("_before") + F.sum("_rows").over(bin_window) - F.col("_rows"),
        )
    )

    def interpolate(fraction: float) -> Column:
        position = get_position(fraction)
        lower = F.max(F.when(contains_position(F.floor(position)), F.col("_value")))
        upper = F.max(F.when(contains_position(F.ceil(position)), F.col("_value")))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    percentile_cols = [
        interpolate(fraction).alias(name) for name, fraction in fractions.items()
    ]
    return ranked_values.groupBy(*keys).agg(*percentile_cols)
