"""Detect schema drift across a table's Parquet files: missing columns and type mismatches.

Spark infers a table's schema from one file and reads a column missing from another file as null,
which would silently drop rows from joins. If the schema defines a default for the column, Spark
uses that instead. Each column therefore gets a sentinel default that never occurs in real data, so
any file that returns the sentinel is missing the column.
"""

import operator
import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chartcue.sources.schemas import TIME

# One SQL literal per data type, outside the range of real values.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854770001L",
    "int": "-2147480001",
    "string": "'\U0010fffd absent'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-02-03 04:05:06.000007'",
}
_TYPE_MISMATCH_PATTERN = re.compile(
    r"DATA_TYPE_MISMATCH\] Encountered error while reading file (\S+)\. "
)


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return the schema with a sentinel default on each field, to detect missing columns."""
    defaults = [
        {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]}
        for field in schema
    ]
    return StructType(
        [StructField(f.name, f.dataType, True, d) for f, d in zip(schema, defaults)]
    )


def _is_column_missing(field: StructField) -> Column:
    return F.col(field.name) == F.expr(field.metadata["EXISTS_DEFAULT"])


def find_drifted_file(df: DataFrame) -> str | None:
    """Return the URI of a file with a missing column or type mismatch, or None if there is none.

    `df` must be read with a schema from `with_sentinel_defaults`. Executors check all files in one
    job. Parquet footer statistics prove that a column exists, so rows are scanned only for
    TIMESTAMP_NTZ columns, whose statistics Spark does not use.
    """
    fields = [field for field in df.schema if "EXISTS_DEFAULT" in field.metadata]
    field_groups = [
        [f for f in fields if (f.dataType == TIME) == is_timestamp]
        for is_timestamp in (False, True)
    ]
    drifted_path_dfs = [
        df.filter(reduce(operator.or_, map(_is_column_missing, group))).select(
            "_metadata.file_path"
        )
        for group in field_groups
        if group
    ]
    try:
        return (
            reduce(DataFrame.union, drifted_path_dfs).agg(F.min("file_path")).first()[0]
        )
    except (Py4JJavaError, PySparkException) as exc:
        if type_mismatch := _TYPE_MISMATCH_PATTERN.search(str(exc)):
            return type_mismatch[1]
        raise


def fail_on_missing_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Add an assertion that fails the query on the first row from a file with a missing column.

    `df` must be read with a schema from `with_sentinel_defaults`.
    """
    missing_column = F.coalesce(
        *(F.when(_is_column_missing(field), field.name) for field in df.schema)
    )
    error_message = F.format_string(
        f"{table_name}.%s is missing in %s", missing_column, F.input_file_name()
    )
    # Spark does not push other predicates below a filter that uses input_file_name().
    validated_df = df.filter(
        F.isnull(F.assert_true(missing_column.isNull(), error_message))
    )
    return validated_df.select(
        [F.col(field.name).cast(field.dataType) for field in df.schema]
    )
