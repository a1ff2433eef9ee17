"""Tests for the shared operator runtime: materialization and executor-side Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartcue.llm.runtime import materialize, with_computed_columns

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_materialize_limits_arrow_batch_size_for_long_texts(spark):
    def measure_batch_bytes(batches):
        return ({"batch_bytes": np.full(len(texts), texts.nbytes)} for texts in batches)

    texts_df = spark.range(300, numPartitions=1).select(
        F.repeat(F.lit("a"), 100_000).alias("text")
    )
    sizes_df = materialize(
        with_computed_columns(
            texts_df, measure_batch_bytes, "batch_bytes long", "text"
        ).drop("text")
    )
    sizes = [row.batch_bytes for row in sizes_df.collect()]
    assert len(sizes) == 300 and max(sizes) < 8 << 20


def test_materialize_restores_session_config_after_failure(spark):
    original_value = spark.conf.get(BATCH_BYTES)
    with pytest.raises(Exception, match="no such text"):
        materialize(
            spark.range(1).select(
                F.raise_error("no such text").cast("string").alias("text")
            )
        )
    assert spark.conf.get(BATCH_BYTES) == original_value
