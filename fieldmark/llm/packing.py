"""Pack document pieces into as few training sequences as their length patterns allow.

Only the length histogram is collected to the driver, where a packing plan allocates slots for each
length. Pieces are assigned to slots by rank. Ranks come from prefix sums, which avoids sending all
pieces of a common length to a single task.
"""

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    least,
    lit,
    struct,
    transform,
    when,
)

from fieldmark.frames import create_local_df
from fieldmark.llm.length_patterns import Pattern, plan_patterns
from fieldmark.llm.lookups import unique_column_name
from fieldmark.llm.prefix_sums import with_prefix_sums
from fieldmark.sources.scratch import materialize

# Longer sequences are planned with multi-token length buckets to bound the size of the plan.
MAX_LENGTH_STEPS = 1024


def pack_pieces(pieces_df: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Add a contiguous zero-based ``sequence_id`` and each piece's ``offset`` in its sequence.

    ``pieces_df`` needs a ``key``, a ``piece`` number and a ``length`` from 1 to ``capacity``, as
    produced by ``tokenize_into_pieces``; any other length raises ``ValueError``. Every row is
    assigned exactly once, including duplicates and rows with null keys. Empty input returns no
    rows. All columns go through three shuffles, so drop ``ids`` unless the sequences will be
    assembled. Existing ``sequence_id`` and ``offset`` columns are overwritten. Pieces of equal
    length are assigned in order of key and piece number.
    """
    steps_col, rank_col, slots_col = (
        unique_column_name(pieces_df, prefix) for prefix in ("steps", "rank", "seats")
    )
    pieces_df = materialize(pieces_df)
    step = math.ceil(capacity / MAX_LENGTH_STEPS)
    max_steps = capacity // step
    length = col("length")
    # A length that rounds up past the last full step still fits in a sequence by itself.
    num_steps = when(
        length.between(1, capacity), least(ceil(length / step), lit(max_steps))
    )
    pieces_df = pieces_df.withColumn(steps_col, num_steps)

    histogram = np.zeros(max_steps + 1, np.int64)
    for size, count in pieces_df.groupBy(steps_col).count().collect():
        if size is None:
            raise ValueError(f"Every piece must have from 1 to {capacity} tokens")
        histogram[size] = count
    slots_df = create_local_df(
        pieces_df.sparkSession,
        _build_rank_ranges(plan_patterns(histogram)),
        "steps long, first_rank long, count long, per_sequence long, first_sequence long",
    ).select(struct("*").alias(slots_col))

    slot = col(rank_col)["before"] - col(slots_col)["first_rank"]
    join_condition = (col(steps_col) == col(slots_col)["steps"]) & slot.between(
        0, col(slots_col)["count"] - 1
    )
    sequence_index = call_function("div", slot, col(slots_col)["per_sequence"])
    longest_first = Window.partitionBy("sequence_id").orderBy(
        col(rank_col)["before"].desc()
    )
    return (
        with_prefix_sums(pieces_df, [steps_col, key, "piece"], **{rank_col: lit(1)})
        .join(broadcast(slots_df), join_condition)
        .withColumn("sequence_id", col(slots_col)["first_sequence"] + sequence_index)
        .withColumn("offset", F.sum(length).over(longest_first) - length)
        .drop(steps_col, rank_col, slots_col)
    )


def assemble_sequences(packed_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and ``pieces`` metadata."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", key, "piece", "length", "ids"))
    )
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _build_rank_ranges(plan: Counter[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """Return the rank range assigned to each length in each pattern, shortest lengths first."""
    slot_groups, first_sequence = [], 0
    for pattern, num_sequences in sorted(plan.items()):
        for length, per_sequence in Counter(pattern).items():
            slot_groups.append(
                (length, first_sequence, per_sequence, per_sequence * num_sequences)
            )
        first_sequence += num_sequences
    rank_ranges, first_rank = [], 0
    for length, first_sequence, per_sequence, count in sorted(slot_groups):
        rank_ranges.append((length, first_rank, count, per_sequence, first_sequence))
        first_rank += count
    return rank_ranges
