"""Versioned Parquet tables with atomic commits, stored as one directory per version."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldmark.frames import create_local_df
from fieldmark.sources.folders import (
    Location,
    is_published,
    list_published_entries,
    publishing,
)

_PREFIX = "version-"

# Retain the previous version for batch replays and in-flight readers.
RETAINED_VERSIONS = 2


class VersionedTable:
    """A Parquet table versioned by batch ID, making writes idempotent and crash-safe."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = str(path)
        self._schema = schema
        self._written: set[int] = set()

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed version numbers, optionally only those less than ``before``."""
        names = list_published_entries(self._spark, self._path)
        committed = [
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        ]
        return [version for version in committed if before is None or version < before]

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return is_published(self._spark, self._folder(version))

    def commit(
        self, version: int, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write ``rows`` as ``version``. This is a no-op if the version is already committed."""
        if not self.has(version):
            with publishing(self._spark, self._folder(version)) as staging_path:
                rows.write.parquet(staging_path, partitionBy=partition_by)
            self._written.add(version)

    def supersede(self, version: int, rows: DataFrame) -> None:
        """Commit ``rows`` as a full snapshot and delete expired versions."""
        self.commit(version, rows)
        self.retire_all_but(sorted(self._written)[-RETAINED_VERSIONS:])

    def retire_all_but(self, retained: Iterable[int]) -> None:
        """Delete versions this instance wrote, except ``retained``. Earlier runs are unaffected."""
        for version in self._written.difference(retained):
            Location(self._spark, self._folder(version)).remove()
            self._written.remove(version)

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the union of ``versions``. Defaults to all versions, for append-only tables."""
        selected_versions = self.versions() if versions is None else versions
        return self._scan(list(map(self._folder, selected_versions)))

    def partitions(self, version: int) -> list[str]:
        """Return the partition values in ``version``."""
        names = list_published_entries(self._spark, self._folder(version))
        return [name.partition("=")[2] for name in names if "=" in name]

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version, for tables where each version is a full snapshot."""
        return self.read(self.versions(before)[-1:])

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _folder(self, version: int) -> str:
        return f"{self._path}/{_PREFIX}{version:010d}"
