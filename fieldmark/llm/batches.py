"""NumPy helpers for the Arrow batches that Spark passes to a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most ``max_bytes`` plus one text in size."""
    if len(texts):
        starts = run_starts(text_bytes(texts)[1][:-1] // max_bytes)
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield texts[start:end]


def lists_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length, null-free lists to a matrix, one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), len(vectors[0]))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no group is split across batches.

    This avoids one Python call per small group. The caller must bound the group size.
    """
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += batch.num_rows
        if num_rows >= min_rows:
            table = pa.Table.from_batches(pending)
            if last_group_start := run_starts(table[key].to_numpy())[-1]:
                yield table[:last_group_start].combine_chunks()
                pending = table[last_group_start:].to_batches()
                num_rows = num_rows - last_group_start
    if num_rows:
        yield pa.Table.from_batches(pending).combine_chunks()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
