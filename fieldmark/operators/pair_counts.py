"""Count item co-occurrences without exploding each set into one row per pair."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

# Approximate per-element speedup of dense matrix multiplication over indexed updates.
_DENSE_PRODUCT_SPEEDUP = 400
_SETS_PER_CHUNK = 2048


def count_pairs(item_sets: DataFrame, num_items: int) -> DataFrame:
    """Count the sets containing each pair, as ``(item_a, item_b, together)`` with a <= b.

    ``item_sets`` must have an ``items`` column of distinct ints from 0 to ``num_items - 1``. Rows
    with a == b count the sets containing that item. Each task aggregates into one square matrix,
    so its shuffle output is bounded by the matrix size, regardless of the number or size of sets.
    """
    return count_pairs_by_tile(item_sets.withColumn("tile", lit(0)), num_items).drop(
        "tile"
    )


def count_pairs_by_tile(item_sets: DataFrame, num_items: int) -> DataFrame:
    """Run ``count_pairs`` per ``tile``. Sort by tile first: each contiguous run allocates a matrix."""

    def iter_tile_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.ListArray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SETS_PER_CHUNK):
                tiles, items = batch.slice(start, _SETS_PER_CHUNK).columns
                for tile in tiles.unique().to_pylist():
                    yield tile, items.filter(tiles.to_numpy() == tile)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, chunks in groupby(iter_tile_chunks(batches), itemgetter(0)):
            pair_counts = np.zeros((num_items, num_items), np.int64)
            for _, items in chunks:
                _accumulate_pair_counts(pair_counts, items)
            a, b = np.nonzero(np.triu(pair_counts))
            columns = (
                np.full(len(a), tile),
                a.astype(np.int32),
                b.astype(np.int32),
                pair_counts[a, b],
            )
            yield pa.record_batch(
                list(columns), ["tile", "item_a", "item_b", "together"]
            )

    return (
        item_sets.select("tile", "items")
        .mapInArrow(
            count_partition, "tile bigint, item_a int, item_b int, together bigint"
        )
        .groupBy("tile", "item_a", "item_b")
        .agg(F.sum("together").alias("together"))
    )


def _accumulate_pair_counts(pair_counts: np.ndarray, item_sets: pa.ListArray) -> None:
    """Update ``pair_counts`` in place: by index for small sets, by dense product for large ones."""
    num_items = len(pair_counts)
    items = item_sets.flatten().to_numpy().astype(np.intp)
    sizes = item_sets.value_lengths().to_numpy().astype(np.intp)
    offsets = np.cumsum(sizes) - sizes
    is_large = sizes**2 * _DENSE_PRODUCT_SPEEDUP > num_items**2

    for size in np.unique(sizes[~is_large]):
        members = items[offsets[sizes == size, None] + np.arange(size)]
        flat_indexes = members[:, :, None] * num_items + members[:, None, :]
        np.add.at(pair_counts.reshape(-1), flat_indexes.ravel(), 1)

    if is_large.any():
        indicator = np.zeros((is_large.sum(), num_items), np.float32)
        row_indexes = np.repeat(np.arange(len(indicator)), sizes[is_large])
        indicator[row_indexes, items[np.repeat(is_large, sizes)]] = 1
        pair_counts += (indicator.T @ indicator).astype(np.int64)
