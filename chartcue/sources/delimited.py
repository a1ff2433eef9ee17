"""Read and write CSV files that round-trip losslessly.

The files are UTF-8 with RFC 4180 quoting, a header row in each, and LF line endings. An unquoted
empty field is null and a quoted one is an empty string, so no sentinel value is reserved for null.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_STRICT_READ_OPTIONS = {
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    # Defaults to the NUL character, which would then be dropped when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write `df` as CSV to a new directory. Row order is preserved across files sorted by name."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with `schema`. A header mismatch or malformed record fails at query time."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS)
        # With the default `nullValue`, quoted empty strings would also be parsed as null.
        .option("nullValue", uuid.uuid4().hex)
        .csv(path)
    )
