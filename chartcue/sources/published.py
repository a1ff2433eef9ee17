"""Partitioned Parquet output that a rerun can replace safely.

Spark's overwrite mode deletes before it writes, so an interrupted run loses a day that was already
delivered, and dynamic partition overwrite keeps stale rows when the new result is empty. Instead, a
run writes new directories and then publishes a manifest of each partition's current directory:

    report/report_date=2024-01-15/version=v1-9f2c41d7/part-*.parquet
    report/report_date=2024-01-15/version=v2-07be55aa/part-*.parquet
    report/_manifests/0000000002.json

Replacements are atomic for readers, and nothing is ever deleted.
"""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartcue.sources.files import Folder


class PublishedTable:
    """A single-writer table that supports atomic partition replacement.

    Partition values are dates, integers or simple strings, identified by their string form.

    Attributes:
        revision: The manifest revision that this instance read or last published; 0 if none.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, partition_by: str
    ) -> None:
        self._spark = spark
        self._location = location
        self._folder = Folder(spark, location)
        self._schema = schema
        self._partition_by = partition_by
        manifest_paths = self._folder.find("_manifests/*.json")
        latest_manifest = (
            json.loads(self._folder.read_text(manifest_paths[-1]))
            if manifest_paths
            else {}
        )
        self.revision: int = latest_manifest.get("revision", 0)
        self._current: dict[str, str | None] = latest_manifest.get("partitions", {})

    @property
    def partitions(self) -> set[str]:
        """The published partitions, including empty ones."""
        return set(self._current)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current version of `partitions` (default: all) without listing other files."""
        requested = self._current if partitions is None else set(map(str, partitions))
        paths = [
            f"{self._location}/{self._current[p]}"
            for p in requested
            if self._current.get(p)
        ]
        if not paths:
            # limit(0) tells the optimizer the relation is empty, so it prunes dependent operators.
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._location
        )
        return reader.parquet(*sorted(paths)).select(*self._schema.names)

    def replace_partition(
        self, partition: object, df: DataFrame, forget: Iterable = (), **options: str
    ) -> None:
        """Atomically replace one partition with `df` and drop those in `forget` from the manifest.

        `df` does not need the partition column. Row order is preserved across the files when they
        are sorted by name. `options` are passed to the Parquet writer.
        """
        version_dir = f"{self._partition_by}={partition}/version={self._new_version()}"
        columns = [name for name in self._schema.names if name != self._partition_by]
        df.select(*columns).write.options(**options).parquet(
            f"{self._location}/{version_dir}"
        )
        dropped = set(map(str, forget))
        retained = {
            name: path for name, path in self._current.items() if name not in dropped
        }
        self._publish({**retained, str(partition): version_dir})

    def replace(self, df: DataFrame, partitions: Iterable | None = None) -> None:
        """Replace `partitions`, or the whole table by default, with `df`.

        A listed partition with no rows in `df` becomes empty.
        """
        version = self._new_version()
        writer = df.select(*self._schema.names, F.lit(version).alias("version")).write
        writer.mode("append").partitionBy(self._partition_by, "version").parquet(
            self._location
        )
        written_partitions = {
            path.split("/")[0].partition("=")[2]: path
            for path in self._folder.find(f"{self._partition_by}=*/version={version}")
        }
        if partitions is None:
            self._publish(written_partitions)
            return
        target_partitions = dict.fromkeys(map(str, partitions))
        if unexpected := written_partitions.keys() - target_partitions.keys():
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(unexpected)}"
            )
        self._publish({**self._current, **target_partitions, **written_partitions})

    def superseded_folders(self) -> list[str]:
        """List superseded or orphaned version directories, for the site's retention policy."""
        current_dirs = set(self._current.values())
        version_dirs = self._folder.find(f"{self._partition_by}=*/version=*")
        return [
            f"{self._location}/{path}"
            for path in version_dirs
            if path not in current_dirs
        ]

    def _new_version(self) -> str:
        return f"v{self.revision + 1}-{uuid.uuid4().hex[:8]}"

    def _publish(self, partitions: dict[str, str | None]) -> None:
        revision = self.revision + 1
        manifest = {"revision": revision, "partitions": partitions}
        self._folder.create_text(
            f"_manifests/{revision:010d}.json",
            json.dumps(manifest, indent=1, sort_keys=True),
        )
        self.revision, self._current = revision, partitions
