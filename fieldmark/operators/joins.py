"""A skew-aware join that broadcasts small lookup tables and otherwise salts hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from fieldmark.frames import broadcast_if_small

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 250_000

# Any key ranked below this limit accounts for under 0.01% of the rows and needs no salting.
MAX_SALTED_KEYS = 10_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a flat lookup table that has few rows per key.

    The lookup is broadcast if its measured size is small enough. Otherwise each hot key is salted
    with a hash of ``salt_columns``, using as many salts as its row count requires, and its lookup
    rows are replicated for each salt. ``lookup`` is read twice, so it should be materialized.
    ``how`` must be ``left`` or ``inner``.
    """
    join_keys = list(join_keys)
    if _estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), join_keys, how)

    hot_keys = broadcast_if_small(
        rows.groupBy(*join_keys)
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_shares"))
        .filter(col("_shares") > 1)
        .orderBy(desc("_shares"), *join_keys)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_shares", lit(1))
    row_hash = xxhash64(*salt_columns)
    # Null keys never match, so their rows can be spread across all partitions.
    has_null_key = array_contains(array(*map(isnull, join_keys)), True)
    salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    salted_rows = (
        rows.join(hot_keys, join_keys, "left").withColumn("_salt", salt).drop("_shares")
    )
    replicated_lookup = (
        lookup.join(hot_keys, join_keys, "left")
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("_shares")
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a flat table's size as Spark rows: 8 bytes per field and row, plus string data."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    row_count, *string_bytes = df.agg(
        count("*"), *(F.sum(octet_length(name)) for name in string_columns)
    ).first()
    return 8 * (len(df.columns) + 1) * row_count + sum(
        size or 0 for size in string_bytes
    )
