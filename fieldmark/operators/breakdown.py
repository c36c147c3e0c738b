"""Result file accuracy by state and month, and site-level bootstrap confidence intervals."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    min_by,
    percentile,
    pmod,
    sort_array,
    struct,
    when,
)

from fieldmark.frames import named_struct
from fieldmark.functions import lines as wide
from fieldmark.functions.sampling import SEED
from fieldmark.functions.values import fill_missing, parse_int
from fieldmark.layout import EVENT_ID, MONTHS, EVENT_COLUMNS, UNKNOWN
from fieldmark.operators.records import LINE_KEY_COLUMNS, extract_records
from fieldmark.operators.scoring import score_counts, with_accuracy
from fieldmark.sources.scratch import materialize

RESAMPLES = 2000
KINDS_PER_BLOCK = 5000


def accuracy_by_state_month(matched: DataFrame, event_lines: DataFrame) -> DataFrame:
    """Compute accuracy by file, state and month, using each ID's first ``event_lines`` record."""
    state, month = (
        wide.field("line", EVENT_COLUMNS.index(name))
        for name in ("state_province", "obs_month")
    )
    segment = named_struct(
        state_province=fill_missing(state, UNKNOWN), obs_month=parse_int(month, MONTHS)
    )
    segments = (
        extract_records(event_lines)
        .select(
            EVENT_ID, struct(*LINE_KEY_COLUMNS).alias("place"), segment.alias("segment")
        )
        .groupBy(EVENT_ID)
        .agg(min_by("segment", "place").alias("segment"))
        .select(EVENT_ID, "segment.*")
    )
    return with_accuracy(
        matched.join(segments, EVENT_ID, "left")
        .fillna({"state_province": UNKNOWN, "obs_month": 0})
        .groupBy("file_name", "state_province", "obs_month")
        .agg(*score_counts())
    )


def bootstrap_by_site(
    matched: DataFrame,
    event_lines: DataFrame,
    num_resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute a 95% confidence interval for each file's accuracy with a cluster bootstrap by site.

    Sites with the same matched and correct ID counts form one group (a *kind*), so a resample only
    needs a draw count per group. The resampling cost therefore barely grows with data volume.
    """
    site = when(wide.has_field("line", 1), wide.field("line", 1))
    event_sites = (
        extract_records(event_lines)
        .select(EVENT_ID, site.alias("site"))
        .groupBy(EVENT_ID)
        .agg(F.min("site").alias("site"))
    )
    site_groups = materialize(
        matched.join(event_sites, EVENT_ID, "left")
        .fillna({"site": UNKNOWN})
        .groupBy("file_name", "site")
        .agg(*score_counts())
        .groupBy("file_name", "total", "correct")
        .agg(count("*").alias("sites"))
    )
    observed = site_groups.groupBy("file_name").agg(
        F.sum(col("total") * col("sites")).alias("total"),
        F.sum(col("correct") * col("sites")).alias("correct"),
        F.sum("sites").alias("sites"),
    )
    intervals = (
        _resampled_accuracies(site_groups, num_resamples, seed)
        .groupBy("file_name")
        .agg(
            percentile("accuracy", 0.025).alias("low"),
            percentile("accuracy", 0.975).alias("high"),
        )
    )
    return with_accuracy(observed).drop("correct").join(intervals, "file_name")


def _resampled_accuracies(
    site_groups: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Compute the pooled accuracy of each file in each resample.

    Site groups are hash-partitioned into blocks of bounded size. All blocks of a file use a shared
    seed to derive the same allocation of draws to blocks, and each then samples its allocation
    from its own groups. The two stages are exactly equivalent to a single multinomial draw.
    """
    file_window = Window.partitionBy("file_name")
    block_sizes = collect_list(struct("block", "sites")).over(file_window)
    blocks = (
        site_groups.withColumn(
            "blocks", ceil(count("*").over(file_window) / KINDS_PER_BLOCK)
        )
        .withColumn("block", pmod(F.hash("total", "correct"), "blocks"))
        .groupBy("file_name", "blocks", "block")
        .agg(
            sort_array(collect_list(array("sites", "total", "correct"))).alias("kinds"),
            F.sum("sites").alias("sites"),
        )
        .withColumn("sizes", block_sizes)
        .repartition(site_groups.count() // KINDS_PER_BLOCK + 1, "file_name", "block")
    )

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield _resample_block(block, num_resamples, seed)

    return with_accuracy(
        blocks.mapInArrow(
            resample_partition,
            "file_name string, resample bigint, total bigint, correct bigint",
        )
        .groupBy("file_name", "resample")
        .agg(F.sum("total").alias("total"), F.sum("correct").alias("correct"))
    )


def _resample_block(block: dict, num_resamples: int, seed: int) -> pa.RecordBatch:
    sizes = np.zeros(block["blocks"], np.int64)
    for entry in block["sizes"]:
        sizes[entry["block"]] = entry["sites"]
    file_seed = [seed, zlib.crc32(block["file_name"].encode())]
    file_rng = np.random.default_rng(file_seed)
    block_draws = file_rng.multinomial(sizes.sum(), sizes / sizes.sum(), num_resamples)

    num_sites, total, correct = np.array(block["kinds"]).T
    block_rng = np.random.default_rng([*file_seed, block["block"] + 1])
    group_draws = block_rng.multinomial(
        block_draws[:, block["block"]], num_sites / num_sites.sum()
    )
    return pa.record_batch(
        {
            "file_name": [block["file_name"]] * num_resamples,
            "resample": np.arange(num_resamples),
            "total": group_draws @ total,
            "correct": group_draws @ correct,
        }
    )
