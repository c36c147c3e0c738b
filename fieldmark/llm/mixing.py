"""Mix sources to target weights by resampling each document at its source's sampling rate.

Sizes are summed per source with map-side aggregation, which scales to sources of any size.
Documents are only shuffled if the source table is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    try_divide,
    when,
)

from fieldmark.functions.values import as_column
from fieldmark.llm.lookups import join_lookup
from fieldmark.llm.prefix_sums import with_prefix_sums
from fieldmark.llm.sampling import uniform
from fieldmark.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def source_sizes(docs_df: DataFrame, size: Column, source: str = "source") -> DataFrame:
    """Return the total ``source_size`` per ``source``, including null. Null sizes count as 0."""
    total = coalesce(F.sum(size), lit(0))
    return materialize(
        docs_df.groupBy(col(source).alias("source")).agg(total.alias("source_size"))
    )


def with_cyclic_weights(sources_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    ranked_df = with_prefix_sums(sources_df, [asc_nulls_last("source")], weight=lit(1))
    index = col("weight.before") % len(weights)
    return ranked_df.withColumn(
        "weight", lit([float(weight) for weight in weights])[index]
    )


def compute_sampling_rates(
    sources_df: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute each source's ``target`` size and ``rate`` from its ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated in proportion to weight. Each target is capped at
    ``max_rate`` times the source's size, and the excess is redistributed to the other sources. A
    source with size 0, or without a positive weight, gets a target and rate of 0.
    """
    weight = greatest(col("weight"), lit(0.0))
    max_target = col("source_size") * float(max_rate)
    # Sources reach their caps in this order as the scale (allocation per unit weight) rises. For
    # each source, compute the scale assuming all earlier ones are capped; the maximum is correct.
    cumulative_df = with_prefix_sums(
        materialize(sources_df.select("source", "source_size", "weight")),
        [try_divide(max_target, weight).asc_nulls_last(), "source"],
        sizes=col("source_size"),
        ceilings=max_target,
        weights=weight,
    )
    candidate_scale = try_divide(
        budget * col("sizes.total") - col("ceilings.before"),
        col("weights.total") - col("weights.before"),
    )
    scale = (
        cumulative_df.filter(weight > 0).agg(F.max(candidate_scale)).first()[0] or 0.0
    )
    rate = least(try_divide(weight * scale, col("source_size")), lit(float(max_rate)))
    return cumulative_df.select(
        "source",
        "source_size",
        least(weight * scale, max_target).alias("target"),
        when(col("source_size") > 0, rate).otherwise(0.0).alias("rate"),
    )


def sample_copy_counts(
    docs_df: DataFrame,
    rates_df: DataFrame,
    key: Column | str = "doc_id",
    source: str = "source",
    seed: int = 42,
) -> DataFrame:
    """Join ``rates_df`` and add the number of ``copies`` of each row to include in the mix.

    The count is the integer part of the rate, plus one with probability equal to the fractional
    part. Sampling hashes ``seed`` and ``key``, so it is deterministic, and rows with equal or null
    keys share a random value. If ids can be null or duplicated, include the text in the key.

    Null is treated as a regular source, and a source without a rate gets no copies. Documents are
    never split or truncated. Empty input returns no rows. Other columns pass through unless their
    names collide with the added columns.
    """
    joined_df = join_lookup(docs_df, materialize(rates_df), source=col(source))
    rate = coalesce("rate", lit(0.0))
    has_extra_copy = uniform(seed, as_column(key)) < rate - floor(rate)
    return joined_df.withColumn(
        "copies", (floor(rate) + has_extra_copy.cast("int")).cast("int")
    )


def explode_copies(sampled_df: DataFrame) -> DataFrame:
    """Explode the output of ``sample_copy_counts`` to one row per copy, indexed by ``copy``."""
    copy_indices = sequence(lit(0), col("copies") - 1)
    return sampled_df.filter(col("copies") > 0).withColumn(
        "copy", explode(copy_indices)
    )
