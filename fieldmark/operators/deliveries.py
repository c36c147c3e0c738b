"""Deduplicate and upsert events from a feed that contains redeliveries and corrections.

The most recently received delivery is kept, with ties broken by the highest delivery id.
"""

import math
from collections.abc import Iterable, Sequence
from statistics import median

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from fieldmark.frames import union_all
from fieldmark.layout import EVENT_ID
from fieldmark.sources.versions import VersionedTable

RECENCY_COLUMNS = ("received_at", "delivery_id")

# Part of the storage layout: merges must use the bucket count that the table was written with.
NUM_BUCKETS = 64

# A bucket with more rows than this is merged by several tasks.
ROWS_PER_TASK = 100_000

_BUCKET_COLUMN = "event_bucket"
_PART_COLUMN = "_part"


def latest_deliveries(
    deliveries: DataFrame, keys: Sequence[str] = (EVENT_ID,)
) -> DataFrame:
    """Return the latest delivery of each event, as identified by ``keys``.

    Spark applies the rank limit in every task before the shuffle, so even a heavily skewed key
    shuffles only one row per task.
    """
    recency_window = Window.partitionBy(*keys).orderBy(*map(desc, RECENCY_COLUMNS))
    ranked = deliveries.withColumn("_rank", row_number().over(recency_window))
    return ranked.filter(col("_rank") == 1).drop("_rank")


class CurrentDeliveries:
    """A persisted table with one row per event, maintained by upserting batches of deliveries.

    Data is stored as Parquet, partitioned by a hash bucket of the event id. Each merge atomically
    commits the affected buckets as a new version, and each bucket is read from the latest version
    that contains it. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        bucketed_schema = StructType(
            [*schema, StructField(_BUCKET_COLUMN, IntegerType())]
        )
        self._table = VersionedTable(spark, path, bucketed_schema)

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self._rows(self._holders(range(NUM_BUCKETS))).drop(_BUCKET_COLUMN)

    def merge(self, deliveries: DataFrame) -> None:
        """Idempotently upsert a batch, keeping the latest delivery of each event."""
        batch = deliveries.withColumn(_BUCKET_COLUMN, _event_hash_bucket(NUM_BUCKETS))
        bucket_sizes = _bucket_sizes(batch)
        if not bucket_sizes:
            return
        existing = self._rows(self._holders(bucket_sizes))
        combined = existing.unionByName(
            _deduplicate_skewed_buckets(batch, bucket_sizes)
        )
        # Each partition holds part of one bucket, so ranking and writing share a shuffle and sort.
        num_partitions = NUM_BUCKETS * _tasks_per_bucket(existing, bucket_sizes)
        partitioned = combined.withColumn(
            _PART_COLUMN, _event_hash_bucket(num_partitions)
        ).repartitionById(num_partitions, _PART_COLUMN)
        merged = latest_deliveries(
            partitioned, [_BUCKET_COLUMN, _PART_COLUMN, EVENT_ID]
        ).drop(_PART_COLUMN)
        # Retain the previous snapshot for in-flight readers.
        previous_versions = self._holders(range(NUM_BUCKETS))
        version = max(self._table.versions(), default=-1) + 1
        self._table.commit(version, merged, partition_by=_BUCKET_COLUMN)
        self._table.retire_all_but([*previous_versions, version])

    def _holders(self, buckets: Iterable[int]) -> dict[int, set[int]]:
        """Group the given buckets by the latest version that contains them."""
        remaining, buckets_by_version = set(buckets), {}
        for version in reversed(self._table.versions()):
            if remaining and (
                matched := remaining & set(map(int, self._table.partitions(version)))
            ):
                buckets_by_version[version] = matched
                remaining -= matched
        return buckets_by_version

    def _rows(self, buckets_by_version: dict[int, set[int]]) -> DataFrame:
        version_dfs = [
            self._table.read([version]).filter(
                col(_BUCKET_COLUMN).isin(sorted(buckets))
            )
            for version, buckets in buckets_by_version.items()
        ]
        return union_all(version_dfs) if version_dfs else self._table.read([])


def _event_hash_bucket(num_buckets: int) -> Column:
    return pmod(F.hash(EVENT_ID), lit(num_buckets))


def _bucket_sizes(batch: DataFrame) -> dict[int, Row]:
    """Count ``rows`` and approximate distinct ``events`` for each bucket in the batch."""
    sizes = batch.groupBy(_BUCKET_COLUMN).agg(
        count("*").alias("rows"), approx_count_distinct(EVENT_ID).alias("events")
    )
    return {size[_BUCKET_COLUMN]: size for size in sizes.collect()}


def _deduplicate_skewed_buckets(
    batch: DataFrame, bucket_sizes: dict[int, Row]
) -> DataFrame:
    """Deduplicate the buckets skewed by redeliveries, leaving the rest of the batch unchanged.

    The extra pass is worthwhile if most rows are duplicates, or if a hot key may overload a task.
    """
    median_rows = median(size.rows for size in bucket_sizes.values())
    skewed_buckets = [
        bucket
        for bucket, size in bucket_sizes.items()
        if size.rows > min(2 * size.events, median_rows + ROWS_PER_TASK)
    ]
    if not skewed_buckets:
        return batch
    is_skewed = col(_BUCKET_COLUMN).isin(skewed_buckets)
    return batch.filter(~is_skewed).unionByName(
        latest_deliveries(batch.filter(is_skewed))
    )


def _tasks_per_bucket(existing: DataFrame, bucket_sizes: dict[int, Row]) -> int:
    """Estimate tasks per bucket. Stored buckets are evenly sized, so counting one is enough."""
    existing_rows = existing.filter(col(_BUCKET_COLUMN) == min(bucket_sizes)).count()
    batch_events = max(size.events for size in bucket_sizes.values())
    return max(1, math.ceil((existing_rows + batch_events) / ROWS_PER_TASK))
