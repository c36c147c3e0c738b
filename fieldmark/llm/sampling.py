"""Hash-based sampling and fold assignment, deterministic across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import crc32, lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def uniform(seed: int, *values: Column) -> Column:
    """Return a uniform value in [0, 1) derived from a hash of the seed and values."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *values), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def in_fold(key: Column, fold: int, num_folds: int) -> Column:
    """Check if the key string's CRC-32 modulo ``num_folds`` equals ``fold``; false for null."""
    return (crc32(key.cast("string")) % num_folds).eqNullSafe(fold)
