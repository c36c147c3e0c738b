"""Shared helpers for streaming query startup, checkpointing and termination."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldmark.session import settings

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# For bounded aggregations, where rows are partially aggregated before reaching the state store.
SMALL_STATE_CONF = {_SHUFFLE_PARTITIONS_KEY: "1"}


def large_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config for unbounded state: RocksDB with the session's shuffle partitions.

    In local mode, partitions are capped at the core count, as extra state stores add no benefit.
    """
    conf = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
    if spark.sparkContext.master.startswith("local"):
        num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        conf[_SHUFFLE_PARTITIONS_KEY] = str(
            min(num_partitions, spark.sparkContext.defaultParallelism)
        )
    return conf


@dataclass(frozen=True)
class RunningStream:
    """A handle to a started streaming query. ``read()`` returns the output committed so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its committed output."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    interval: str | None,
    state_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``<output_dir>/checkpoint``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates. ``state_conf`` is fixed on the first run.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        **trigger
    )
    with settings(spark, state_conf or {}):
        return writer.start()


def drain(batch_df: DataFrame) -> None:
    """Write a replayed, already committed batch to the noop sink so its state is still updated."""
    batch_df.write.format("noop").mode("append").save()
