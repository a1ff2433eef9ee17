"""Helpers for small test corpora. All texts are synthetic."""

import random

import duckdb

from tests.support.compare import assert_same_rows

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "digest",
    "salt",
    "node",
    "bucket",
    "version",
    "position",
    "count",
    "a.b",
)


def collect_and_check_extras(df, *columns):
    """Collect `columns` as tuples, asserting that all extra columns are preserved."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [tuple(row[name] for name in columns) for row in rows]


def random_text(seed, num_words):
    """Generate a text of `num_words` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "an ber ció dor ein fle gué hon ist jas kel lum mö nur ost".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def assert_matches_sql(df, source, query):
    """Assert that `df` matches the schema and rows of a DuckDB query on the source's documents."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source}/documents.parquet").create_view("documents")
        expected = connection.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )
