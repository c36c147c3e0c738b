"""Helpers for joining lookup tables back to source rows with any schema."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

BROADCAST_BYTES = 16 << 20
FILTER_WORDS = 1 << 20


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}_{suffix}") not in existing
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small, or a merge hint otherwise.

    Adaptive query execution splits the skewed keys of a sort-merge join, provided that the other
    side is not itself the output of an aggregation or join on the same key.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "merge")


def join_lookup(rows: DataFrame, lookup: DataFrame, **keys: Column) -> DataFrame:
    """Left join ``rows`` to ``lookup``, a materialized table with one row per join key.

    Only the lookup's non-key columns are added. ``keys`` maps each of its key columns to an
    expression over ``rows``. The join is null-safe, and unmatched rows get nulls.
    """
    match_col = unique_column_name(rows, "match")
    packed = with_join_hint(lookup).select(struct("*").alias(match_col))
    conditions = [
        value.eqNullSafe(col(match_col)[name]) for name, value in keys.items()
    ]
    value_cols = {
        name: col(match_col)[name] for name in lookup.columns if name not in keys
    }
    return rows.join(packed, conditions, "left").withColumns(value_cols).drop(match_col)


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys``, plus some false positives, without shuffling them.

    The Bloom filter uses two bits per key. It is broadcast as at most ``FILTER_WORDS`` longs,
    regardless of the number of keys.
    """
    key_hash = xxhash64(key)
    word_idx = pmod(shiftright(key_hash, 12), lit(FILTER_WORDS))
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pmod(bits, lit(64)).cast("int"))
        for bits in (key_hash, shiftright(key_hash, 6))
    )
    key_mask = first_bit.bitwiseOR(second_bit)
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    filter_words = keys.groupBy(word_idx.alias(word_col)).agg(
        bit_or(key_mask).alias(bits_col)
    )
    is_set = (word_idx == col(word_col)) & (
        col(bits_col).bitwiseAND(key_mask) == key_mask
    )
    return rows.join(broadcast(filter_words), is_set, "left_semi")
