"""Streaming daily presence counts that handle late, duplicate and corrected checklists."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnotnull,
    left,
    length,
    lit,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fieldmark.functions.values import parse_observation_date, utc_date, parse_int
from fieldmark.layout import DEFAULT_SPECIES, EVENT_ID, REGIONS
from fieldmark.operators.deliveries import RECENCY_COLUMNS
from fieldmark.operators.examples import species_label
from fieldmark.sources.versions import VersionedTable
from fieldmark.streaming.runner import RunningStream, drain, large_state_conf, start

LATE_AFTER_DAYS = 30

# Number of trailing characters dropped from the event ID to form the state key. Events with the
# same prefix share one state entry and one Python UDF call.
ID_CHARS_PER_STATE_GROUP = 3

_COUNT_COLUMNS = ["events", "present", "late"]
_COUNTS_SCHEMA = "obs_date date, region int, events bigint, present bigint, late bigint"
_CHANGES_SCHEMA = (
    "day bigint, region bigint, events bigint, present bigint, late bigint"
)
_DELIVERY_COLUMN_TYPES = {
    EVENT_ID: "string",
    **dict.fromkeys([*RECENCY_COLUMNS, "day", "region", *_COUNT_COLUMNS], "bigint"),
}


def daily_presence(
    checklists_df: DataFrame,
    output_dir: str,
    species: int = DEFAULT_SPECIES,
    interval: str | None = None,
) -> RunningStream:
    """Maintain counts of deduplicated deliveries by day and region in ``<output_dir>/counts``.

    The state holds the latest delivery per event. Each micro-batch adds the new latest deliveries
    to the counts and retracts the ones they supersede, so history is never reaggregated.
    """
    spark = checklists_df.sparkSession
    deltas_df = (
        _contributions(checklists_df, species)
        # Deduplicate before the shuffle to avoid skew from events with many deliveries.
        .mapInPandas(
            lambda batches: map(_get_latest_deliveries, batches),
            ", ".join(
                f"{name} {dtype}" for name, dtype in _DELIVERY_COLUMN_TYPES.items()
            ),
        )
        .withColumn("stem", left(EVENT_ID, length(EVENT_ID) - ID_CHARS_PER_STATE_GROUP))
        .groupBy("stem")
        .applyInPandasWithState(
            _compute_count_deltas,
            _CHANGES_SCHEMA,
            ", ".join(
                f"{name} array<{dtype}>"
                for name, dtype in _DELIVERY_COLUMN_TYPES.items()
            ),
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            "date_from_unix_date(int(day)) AS obs_date",
            "int(region) AS region",
            *_COUNT_COLUMNS,
        )
    )
    counts_table = VersionedTable(spark, f"{output_dir}/counts", _COUNTS_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if counts_table.has(batch_id):
            drain(batch_df)
        counts_table.supersede(
            batch_id,
            batch_df.unionByName(counts_table.latest(before=batch_id))
            .groupBy("obs_date", "region")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .where(col("events") > 0),
        )

    writer = deltas_df.writeStream.foreachBatch(merge_batch)
    query = start(spark, writer, output_dir, interval, large_state_conf(spark))
    return RunningStream(query, counts_table.latest)


def _contributions(checklists_df: DataFrame, species: int) -> DataFrame:
    """Compute each delivery's count contributions, filling nulls so pandas keeps integer dtypes."""
    obs_date = col("obs_date")
    label = col("label")
    min_long = lit(-(2**63))
    is_counted = isnotnull(obs_date) & isnotnull(label)
    is_late = datediff(utc_date("received_at"), obs_date) > LATE_AFTER_DAYS
    numeric_cols = {
        "received_at": coalesce(unix_micros("received_at"), min_long),
        "delivery_id": coalesce("delivery_id", min_long),
        "day": unix_date(obs_date),
        "region": parse_int("bcr", REGIONS),
        "events": is_counted,
        "present": when(is_counted, label),
        "late": is_counted & is_late,
    }
    parsed_cols = {
        "obs_date": parse_observation_date("obs_year", "obs_day"),
        "label": species_label(species),
    }
    return checklists_df.withColumns(parsed_cols).select(
        EVENT_ID,
        *(
            zeroifnull(expr.cast("long")).alias(name)
            for name, expr in numeric_cols.items()
        ),
    )


def _get_latest_deliveries(deliveries: pd.DataFrame) -> pd.DataFrame:
    return deliveries.sort_values(list(RECENCY_COLUMNS)).drop_duplicates(
        EVENT_ID, keep="last"
    )


def _compute_count_deltas(
    stem: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert incoming deliveries into one group's state and yield the nonzero count deltas."""
    incoming = pd.concat([pdf[list(_DELIVERY_COLUMN_TYPES)] for pdf in arrivals])
    previous = (
        pd.DataFrame(dict(zip(_DELIVERY_COLUMN_TYPES, state.get)))
        if state.exists
        else incoming.iloc[:0]
    )
    latest = _get_latest_deliveries(pd.concat([previous, incoming]))
    state.update(tuple(latest[name].tolist() for name in _DELIVERY_COLUMN_TYPES))

    signed_counts = pd.concat(
        [latest, previous.assign(**{name: -previous[name] for name in _COUNT_COLUMNS})]
    )
    deltas = signed_counts.groupby(["day", "region"], as_index=False)[
        _COUNT_COLUMNS
    ].sum()
    yield deltas[deltas[_COUNT_COLUMNS].any(axis=1)]
