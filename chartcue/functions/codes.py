"""Column expressions that map source codes and conditions to report values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartcue.functions.text import text_equals


def decode_code(code: Column, labels: Mapping, default: Column | str) -> Column:
    """Map each code to its label, falling back to `default` for unmapped codes and nulls."""
    decoded = F.when(code.isNull(), default)
    for known_code, label in labels.items():
        decoded = decoded.when(code == known_code, label)
    return decoded.otherwise(default)


def replace_sentinel(value: Column, sentinel: str | int, replacement: Column) -> Column:
    """Replace `sentinel` with `replacement`, ignoring case and trailing spaces. Preserve nulls."""
    is_sentinel = (
        text_equals(value, sentinel) if isinstance(sentinel, str) else value == sentinel
    )
    return F.when(is_sentinel, replacement).otherwise(value)


def is_true(condition: Column) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def yes_no_flag(condition: Column) -> Column:
    """Return 'Yes' where the condition is true and 'No' where it is false or null."""
    return F.when(condition, "Yes").otherwise("No")
