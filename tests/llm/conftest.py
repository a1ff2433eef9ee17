"""Spark session and document fixtures for the LLM tests."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with few shuffle partitions and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a factory for (id, text) DataFrames with extra columns set to their own names."""

    def make_corpus(rows):
        docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
        return docs.select(
            "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
        )

    return make_corpus
