"""SimHash near-duplicate detection using an inverted index on (position, byte).

A fingerprint has 8 bytes, and each differing bit changes at most one of them. Fingerprints within
Hamming distance ``d`` therefore match in at least ``8 - d`` byte positions. The search builds a
posting list for each (position, byte), counts the lists that each pair shares, keeps the candidate
pairs that reach that minimum and verifies their Hamming distance.

A global index would have only 2,048 posting lists, each holding 1/256 of the corpus. The index is
therefore sharded using the pigeonhole principle, so that every close pair shares at least one
shard. Oversized shards are split recursively without losing any pair. Each task emits only enough
edges to connect its verified pairs, and fingerprints are deduplicated before indexing.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from fieldmark.frames import union_all
from fieldmark.llm.batches import concat_ranges, run_starts, rebatch_by_key
from fieldmark.llm.components import EDGE_SCHEMA, label_components, contract_to_stars
from fieldmark.llm.lookups import join_lookup, with_join_hint, unique_column_name
from fieldmark.sources.scratch import materialize

BITS = 64
BYTES = 8
HASH_SEED = 42
MAX_SHARD_ROWS = 512

_SHINGLES_PER_BATCH = 60_000
_PAIRS_PER_BATCH = 250_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, including duplicates. Text shorter than a shingle counts as one
    shingle. Null text, or text without words, has fingerprint 0.
    """

    def hash_text(data: bytes | None) -> int:
        words = (data or b"").lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
        )
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
        )

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array([hash_text(data.as_py()) for data in encoded], pa.int64())

    return simhash(text)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id``, its cluster's minimum key.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``. Null and
    empty texts have fingerprint 0 and are clustered normally. Duplicate rows are preserved. Sharing
    a key does not connect rows, and ``component_id`` is null only if all keys in the cluster are
    null. Text is never truncated. Empty input returns no rows, and other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            col(key).alias("label"), fingerprint(col(text), shingle_words).alias("node")
        )
    )
    return _with_component_label(fingerprints, max_distance).select(
        col("label").alias(key),
        col("node").alias("fingerprint"),
        col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum key in each ``cluster_near_duplicates`` cluster.

    Null keys sort last, ties are broken by text hash, and exact duplicates are reduced to one row.
    All columns are preserved, regardless of their names.
    """
    label = struct(
        isnull(key).alias("keyless"),
        col(key).alias("key"),
        xxhash64(text).alias("text"),
    )
    fingerprints = materialize(
        docs.select(
            label.alias("label"), fingerprint(col(text), shingle_words).alias("node")
        )
    )
    is_canonical_col = unique_column_name(docs, "leads")
    dedup_key_col = unique_column_name(docs, "identity")
    # Most rows are canonical and unique, so only the rest need to be joined back to the documents.
    duplicates = materialize(
        _with_component_label(fingerprints, max_distance)
        .groupBy("label", (col("label") == col("leader")).alias(is_canonical_col))
        .count()
        .filter(~col(is_canonical_col) | (col("count") > 1))
        .drop("count")
    )
    flagged = join_lookup(docs, duplicates, label=label)
    deduplicated = flagged.filter(isnull(is_canonical_col))
    if not duplicates.filter(is_canonical_col).isEmpty():
        canonical = (
            flagged.filter(is_canonical_col)
            .withColumn(dedup_key_col, label)
            .dropDuplicates([dedup_key_col])
        )
        deduplicated = deduplicated.union(canonical.drop(dedup_key_col))
    return deduplicated.drop(is_canonical_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_shard_rows: int = MAX_SHARD_ROWS
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``.

    The edges form the same connected components as the full set of close pairs.
    """
    if not 0 <= max_distance < BYTES:
        raise ValueError(
            f"Only distances from 0 to {BYTES - 1} guarantee a shared byte"
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "shard"):
            shards, nodes, free_masks = (
                batch[name].to_numpy() for name in ("shard", "node", "free")
            )
            starts = run_starts(shards)
            pair_counts = np.diff(starts, append=len(shards)) ** 2 // 2
            split_indices = starts[
                run_starts((np.cumsum(pair_counts) - pair_counts) // _PAIRS_PER_BATCH)
            ][1:]
            for chunk in zip(
                *(
                    np.split(values, split_indices)
                    for values in (shards, nodes, free_masks)
                )
            ):
                yield contract_to_stars(*_find_close_pairs(*chunk, max_distance))

    index = _build_index_shards(fingerprints, max_distance, max_shard_rows)
    return (
        index.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(search_partition, EDGE_SCHEMA)
    )


def _with_component_label(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the minimum ``label`` in the connected component of each row's ``node``."""
    min_label = F.min("label").alias("label")
    nodes = materialize(
        fingerprints.groupBy("node").agg(min_label, count("*").alias("copies"))
    )
    components = label_components(nodes, find_near_duplicate_edges(nodes, max_distance))
    # Most rows have no duplicate or edge, so they need no lookup entry and keep their own label.
    non_singletons = (
        nodes.filter(col("copies") > 1).drop("copies").unionByName(components)
    )
    component_labels = materialize(
        non_singletons.groupBy("node").agg(F.min("label").alias("leader"))
    )
    joined = join_lookup(fingerprints, component_labels, node=col("node"))
    return joined.withColumn("leader", coalesce("leader", "label"))


def _build_index_shards(
    fingerprints: DataFrame, max_distance: int, max_rows: int
) -> DataFrame:
    """Replicate each ``node`` into shards whose members differ only in the ``free`` bitmask.

    Bytes are assigned round-robin to ``max_distance + 2`` blocks, so a close pair matches on two.
    That is 32 bits at distance 2, so only near-duplicate clusters produce an oversized ``shard``.
    Its free bits are then split into ``max_distance + 1`` blocks, so the pair matches on one.
    Fingerprints are distinct, so a shard's maximum size shrinks with its number of free bits.
    """
    byte_masks = [0xFF << 8 * position for position in range(BYTES)]
    blocks = [
        sum(byte_masks[block :: max_distance + 2]) for block in range(max_distance + 2)
    ]
    masks = np.array(
        [sum(blocks) - sum(shared) for shared in combinations(blocks, 2)], np.uint64
    )
    free_mask = explode(lit(masks.view(np.int64).tolist()).cast("array<long>"))
    pending = fingerprints.select("node", free_mask.alias("free"))
    completed = []
    while True:
        pending = pending.withColumn(
            "shard", xxhash64("free", col("node").bitwiseOR(col("free")))
        )
        shard_sizes = (
            pending.filter(bit_count("free") > max_distance).groupBy("shard").count()
        )
        oversized_shards = materialize(
            shard_sizes.filter(col("count") > max_rows).select("shard")
        )
        if oversized_shards.isEmpty():
            return union_all([*completed, pending])
        oversized_shards = with_join_hint(oversized_shards)
        completed.append(pending.join(oversized_shards, "shard", "left_anti"))
        submask = explode(
            _leave_one_block_out_masks(col("free"), max_distance + 1)
        ).alias("free")
        # Deduplicate, because different oversized shards may produce the same subshard.
        rows_to_split = pending.join(oversized_shards, "shard", "left_semi")
        pending = materialize(rows_to_split.select("node", submask).distinct())


def _leave_one_block_out_masks(mask: Column, num_blocks: int) -> Column:
    """Split a mask's set bits round-robin into blocks and return it with each cleared in turn."""
    all_bits = lit(np.left_shift(1, np.arange(BITS)).tolist())
    set_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def clear_block(block: int) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block)
        return aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseXOR(bit))

    return array(*map(clear_block, range(num_blocks)))


def _find_close_pairs(
    shards: np.ndarray,
    fingerprints: np.ndarray,
    free_masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the fingerprint pairs within ``max_distance`` in a batch of complete index shards."""
    num_rows = len(fingerprints)
    shard_number = np.cumsum(np.r_[0, shards[1:] != shards[:-1]])
    is_indexed = free_masks.view(np.uint8).reshape(num_rows, BYTES) != 0
    # If a close pair could differ in every byte with a free bit, also index a shared byte.
    fallback_rows = np.flatnonzero(is_indexed.sum(axis=1) <= max_distance)
    is_indexed[fallback_rows, is_indexed[fallback_rows].argmin(axis=1)] = True
    row_ids, positions = np.nonzero(is_indexed)
    byte_values = fingerprints.view(np.uint8).reshape(num_rows, BYTES)[
        row_ids, positions
    ]
    posting_keys = (shard_number[row_ids] * BYTES + positions) * 256 + byte_values
    order = np.argsort(posting_keys, kind="stable")
    posting_keys = posting_keys[order]
    row_ids = row_ids[order]

    next_indices = np.arange(1, len(row_ids) + 1)
    pair_counts = (
        np.searchsorted(posting_keys, posting_keys, side="right") - next_indices
    )
    pair_ids = (
        np.repeat(row_ids, pair_counts) * num_rows
        + row_ids[concat_ranges(next_indices, pair_counts)]
    )
    unique_pair_ids, match_counts = np.unique(pair_ids, return_counts=True)
    left, right = np.divmod(unique_pair_ids, num_rows)

    # Unindexed bytes have no free bits, so they match across the whole shard.
    is_candidate = (
        match_counts + (BYTES - is_indexed.sum(axis=1))[left] >= BYTES - max_distance
    )
    left = fingerprints[left[is_candidate]]
    right = fingerprints[right[is_candidate]]
    is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return left[is_close], right[is_close]
