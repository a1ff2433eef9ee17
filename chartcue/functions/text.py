"""Text comparisons that ignore case and trailing spaces, matching the source system's collation."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces for comparison and sorting.

    Leading spaces, tabs and accents remain significant.
    """
    return F.lower(F.rtrim(text))


def normalize_text_or_null(text: Column | str) -> Column:
    """Apply `normalize_text`, returning null for text that is empty or only spaces."""
    return F.nullif(normalize_text(text), F.lit(""))


def text_in(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether the text equals any of `values` after normalization. Null text yields null."""
    return normalize_text(text).isin([value.rstrip(" ").lower() for value in values])


def text_equals(text: Column | str, value: str) -> Column:
    """Check whether the text equals `value` after normalization. Null text yields null."""
    return text_in(text, [value])


def prefix_pattern(prefix: str) -> str:
    """Build a LIKE pattern for text that starts with `prefix`, escaping any wildcards in it."""
    return re.sub(r"([\\%_])", r"\\\1", prefix) + "%"
