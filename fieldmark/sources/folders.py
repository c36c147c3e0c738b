"""Hadoop file system utilities and atomic publishing of job outputs."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


class Location:
    """A fully qualified path on the Hadoop file system selected by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._conf = spark._jsc.hadoopConfiguration()
        self._files = self._path.getFileSystem(self._conf)
        self._path = self._files.makeQualified(self._path)

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def sibling(self, name: str) -> "Location":
        """Return the location of ``name`` in the same parent directory."""
        return Location(self._spark, f"{self._path.getParent().toString()}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether this path or glob pattern (e.g. ``*.csv``) matches anything."""
        return bool(self._files.globStatus(self._path))

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def row_groups(self) -> int:
        """Return the row group count from this Parquet file's footer."""
        parquet = self._spark._jvm.org.apache.parquet.hadoop
        return (
            parquet.ParquetFileReader.readFooter(self._conf, self._path)
            .getBlocks()
            .size()
        )

    def entries(self) -> list[str]:
        """The names in this folder; none if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def walk(self) -> Iterator[tuple[str, int | None]]:
        """Recursively yield the URI and size of each file under this path or glob pattern.

        Hidden entries, which Spark's readers skip, are yielded with size None and not traversed.
        """
        queue = list(self._files.globStatus(self._path) or [])
        num_roots = len(queue)
        for index, status in enumerate(queue):
            path = status.getPath()
            is_dir = status.isDirectory()
            is_hidden = path.getName().startswith(("_", "."))
            if is_dir and (index < num_roots or not is_hidden):
                queue.extend(self._files.listStatus(path))
            else:
                yield path.toUri().toString(), None if is_hidden else status.getLen()

    def create_folder(self, temporary: bool = False) -> None:
        """Create this directory, failing if it exists. If ``temporary``, delete it on exit."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self._files.mkdirs(self._path)
        if temporary:
            self._files.deleteOnExit(self._path)

    def _touch(self) -> None:
        self._files.create(self._path).close()

    def _move_to(self, target: "Location") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def rename(self, name: str) -> None:
        """Rename this file or directory within its parent directory."""
        self._move_to(self.sibling(name))

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths created by the current run."""
        self._files.delete(self._path, True)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob pattern matches nothing."""
    if not Location(spark, path).has_matches():
        raise FileNotFoundError(f"{description} does not exist: {path}")


def _moving_marker_name(name: str) -> str:
    return f"_{name}.moving"


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is not partial output from an interrupted move."""
    target = Location(spark, path)
    return (
        target.exists()
        and not target.sibling(_moving_marker_name(target.name)).exists()
    )


def list_published_entries(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of fully published outputs, using a single directory listing."""
    names = set(Location(spark, directory).entries())
    return sorted(
        name
        for name in names
        if name[0] not in "_." and _moving_marker_name(name) not in names
    )


@contextmanager
def publishing(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield a staging path and move its contents to ``path`` if the block succeeds.

    Fails fast if the output already exists, unless ``replace`` is set. Replaced output is not
    deleted: it is backed up next to the new output as ``_<name>.replaced-<id>``. A marker file
    guards the final move, which is not atomic on object stores.
    """
    target = Location(spark, path)
    if is_published(spark, path) and not replace:
        raise FileExistsError(f"Output already exists: {path}")
    run_id = uuid.uuid4().hex[:12]
    staging_dir = target.sibling(f"_{target.name}.staging-{run_id}")
    staging_dir.create_folder()
    try:
        staging_path = f"{staging_dir}/content"
        yield staging_path
        if is_published(spark, path) and not replace:
            raise FileExistsError(f"Another run wrote the output first: {path}")
        if target.exists():
            backup = target.sibling(f"_{target.name}.replaced-{run_id}")
            target._move_to(backup)
            log.warning("The earlier content of %s is kept in %s", target, backup)
        marker = target.sibling(_moving_marker_name(target.name))
        marker._touch()
        Location(spark, staging_path)._move_to(target)
        marker.remove()
    finally:
        staging_dir.remove()


def publish_table(
    df: DataFrame, path: str, replace: bool = False, partition_by: str | None = None
) -> DataFrame:
    """Publish ``df`` as a Parquet table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    with publishing(spark, path, replace) as staging_path:
        df.write.parquet(staging_path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(str(path))
