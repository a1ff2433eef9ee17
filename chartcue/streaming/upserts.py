"""A Parquet streaming sink that supports keyed upserts and append-only writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartcue.operators.joins import join_semi
from chartcue.operators.pruning import (
    fits_broadcast,
    build_range_predicate,
    apply_bloom_filter,
)
from chartcue.operators.ranking import keep_max_per_key
from chartcue.sources.published import PublishedTable
from chartcue.sources.schemas import COUNT, build_schema
from chartcue.sources.scratch import cached

# Keep Parquet pages small, because a lookup reads whole pages.
_LOOKUP_WRITE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class UpsertTable:
    """A merge-on-read table: batches store only changed keys, and reads use each key's latest batch.

    Writes are idempotent because a replayed batch overwrites its own partition. Compaction is
    tiered: every `fan_in` batches are merged into one, then every `fan_in` of those, and so on. A
    long-running stream therefore keeps few partitions and rewrites each row only a few times.

    Args:
        keys: Key columns, which must not contain nulls. If empty, the table is append-only.
        sorted_by: An integer lookup column. Batches are sorted by it on write, so that a lookup
            reads only the Parquet pages covering the requested values.
        sort_per_file: Sort new batches within partitions instead of globally. This avoids shuffling
            wide rows, but a lookup reads pages from every file until the batch is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str] = (),
        fan_in: int = 16,
        sorted_by: str | None = None,
        sort_per_file: bool = False,
    ) -> None:
        if fan_in < 2:
            raise ValueError("at least two batches must be folded at a time")
        self._batches = PublishedTable(
            spark, location, build_schema(schema, batch=COUNT), "batch"
        )
        self._keys = keys
        self._fan_in = fan_in
        self._sorted_by = sorted_by
        self._sort_per_file = sort_per_file

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the stored batch ids in ascending order, optionally only those below `before`."""
        stored_ids = sorted(map(int, self._batches.partitions))
        return [
            batch_id for batch_id in stored_ids if before is None or batch_id < before
        ]

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write `df`, replacing all existing rows for the keys it contains."""
        self._compact(before=batch_id)
        self._store(batch_id, df)

    def _store(self, batch_id: int, df: DataFrame, forget: Sequence[int] = ()) -> None:
        if self._sorted_by is None:
            self._batches.replace_partition(batch_id, df, forget)
            return
        if self._sort_per_file and not forget:
            sorted_df = df.sortWithinPartitions(self._sorted_by)
            self._batches.replace_partition(
                batch_id, sorted_df, **_LOOKUP_WRITE_OPTIONS
            )
            return
        # Cache the input because a global sort reads it twice, first to sample the range bounds.
        with cached(df):
            sorted_df = df.orderBy(self._sorted_by)
            self._batches.replace_partition(
                batch_id, sorted_df, forget, **_LOOKUP_WRITE_OPTIONS
            )

    def written_by(self, *batch_ids: int) -> DataFrame:
        """Return the rows written by the given batches, including superseded rows."""
        return self._batches.read(batch_ids).drop("batch")

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows.

        Args:
            matching: Values for some or all of the key columns. Only matching rows are read.
            before: A batch id. If given, read the table as of the start of that batch.
        """
        return self._newest(self.batch_ids(before), matching)

    def _newest(
        self, batch_ids: Sequence[int], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._batches.read(batch_ids)
        if matching is not None and batch_ids:
            if self._sorted_by in matching.columns:
                df = df.filter(build_range_predicate(matching, self._sorted_by))
                df = (
                    df
                    if fits_broadcast(matching)
                    else apply_bloom_filter(df, matching, self._sorted_by)
                )
            df = join_semi(df, matching, matching.columns)
        if self._keys and len(batch_ids) > 1:
            df = keep_max_per_key(df, self._keys, "batch")
        return df.drop("batch")

    def _compact(self, before: int) -> None:
        """Compact only earlier batches, since they are committed and cannot be replayed."""
        span = 1
        while before and before % (span * self._fan_in) == 0:
            span *= self._fan_in
        ids_to_compact = [
            batch_id for batch_id in self.batch_ids(before) if batch_id >= before - span
        ]
        if len(ids_to_compact) > 1:
            self._store(
                ids_to_compact[-1], self._newest(ids_to_compact), forget=ids_to_compact
            )


def build_note_upsert_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    keys: Sequence[str] = ("note_id",),
    sort_per_file: bool = False,
) -> UpsertTable:
    """Build an upsert table sorted by `note_id` for efficient per-batch note lookups."""
    return UpsertTable(
        spark, location, schema, keys, sorted_by="note_id", sort_per_file=sort_per_file
    )
