"""Feature hashing for text, using whole words and their prefixes and suffixes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldmark.llm.batches import (
    to_list_array,
    run_starts,
    splitmix64,
    text_bytes,
    text_slices,
)

FEATURE_BITS = 24
STEM_BYTES = (4, 5, 6, 7, 8)
ENDING_BYTES = (5,)

_SLICE_BYTES = 256 << 10
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


def extract_features(
    texts: pa.Array, mask: np.ndarray | None = None
) -> Iterator[pa.ListArray]:
    """Yield each text's sorted, distinct features in batches. Null texts produce empty lists.

    If provided, ``mask`` is a bitmask from ``feature_mask`` that selects the features to keep.
    """
    for batch in text_slices(texts, _SLICE_BYTES):
        packed_pairs = []
        for rows, features in _word_features(batch):
            if mask is not None:
                selected = np.flatnonzero(
                    mask[features >> 3] >> (features & 7).astype(np.uint8) & 1
                )
                rows = rows[selected]
                features = features[selected]
            packed_pairs.append(rows << FEATURE_BITS | features)
        pairs = np.sort(np.concatenate(packed_pairs))
        rows, features = np.divmod(pairs[run_starts(pairs)], 1 << FEATURE_BITS)
        yield to_list_array(
            features.astype(np.int32), np.bincount(rows, minlength=len(batch))
        )


def feature_mask(features: np.ndarray) -> np.ndarray:
    """Encode a set of features as a fixed-size 2 MB bitmask with one bit per possible feature."""
    present = np.zeros(1 << FEATURE_BITS, bool)
    present[features] = True
    return np.packbits(present, bitorder="little")


def _word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and feature hashes for whole words, then each prefix and suffix length."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    empty, padding = (pa.scalar(value, texts.type) for value in ("", " " * 8))
    padded = pc.binary_join_element_wise(
        empty, normalized.fill_null(""), empty, padding
    )
    data, offsets = text_bytes(padded)
    starts, ends = (np.flatnonzero(np.diff(_IS_WORD_BYTE[data])) + 1).reshape(-1, 2).T
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    lengths = ends - starts

    # Read each word's first and last eight bytes as uint64. Bytes outside it are shifted out below.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    head = uint64_view[starts]
    tail = uint64_view[ends - 8]

    def hash_features(kind: int, values: np.ndarray) -> np.ndarray:
        salt = splitmix64(np.array([kind], np.uint64))
        return (splitmix64(values ^ salt) >> 64 - FEATURE_BITS).view(np.int64)

    yield rows, hash_features(
        0, splitmix64(head << excess_bits) + (tail >> excess_bits)
    )
    for size in STEM_BYTES:
        eligible = np.flatnonzero(lengths > size)
        yield rows[eligible], hash_features(1, head[eligible] << 64 - 8 * size)
    for size in ENDING_BYTES:
        eligible = np.flatnonzero(lengths > size)
        yield rows[eligible], hash_features(2, tail[eligible] >> 64 - 8 * size)
