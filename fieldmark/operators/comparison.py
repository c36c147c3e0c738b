"""Pairwise comparison, majority voting and greedy ensemble selection across result files."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from fieldmark.frames import broadcast_if_small, named_struct, create_local_df
from fieldmark.functions.metrics import sum_if
from fieldmark.functions.votes import majority_vote, mean_vote
from fieldmark.layout import EVENT_ID
from fieldmark.operators.pair_counts import count_pairs_by_tile
from fieldmark.operators.scoring import (
    ResultFiles,
    is_correct,
    matched_ids,
    with_accuracy,
)
from fieldmark.sources.scratch import materialize

FILES_PER_BLOCK = 256


def _vote() -> Column:
    """Parse ``value`` as a vote, returning null unless it is exactly ``0`` or ``1``."""
    return when(col("value") == "1", 1).when(col("value") == "0", 0)


def vote_files(results: ResultFiles) -> DataFrame:
    """Predict each id from the mean vote of the files that have one unambiguous entry for it."""
    return (
        results.claims()
        .groupBy(EVENT_ID)
        .agg(count(_vote()).alias("votes"), F.sum(_vote()).alias("yes"))
        .select(
            EVENT_ID,
            "votes",
            mean_vote("yes", "votes").alias("mean_vote"),
            majority_vote("yes", "votes").alias("prediction"),
        )
    )


def compare_files(results: ResultFiles, truth: ResultFiles) -> DataFrame:
    """Compute agreement and McNemar's statistic for each pair of files, on ids matched in both.

    Each file is encoded as three items: correct, incorrect, and incorrect with a specific value.
    Each id produces one item set for the first two types, plus one set of the third type per
    incorrect value. All metrics are derived from item co-occurrence counts, which avoids a
    self-join. Files are split into blocks, and each pair of blocks (a tile) is counted separately.
    """
    file_count = max(results.names().count(), 1)
    block_size = min(file_count, FILES_PER_BLOCK)
    num_blocks = math.ceil(file_count / FILES_PER_BLOCK)
    # The unpartitioned window only processes one row per file.
    file_no = row_number().over(Window.orderBy("file_name")) - 1
    files = broadcast_if_small(
        results.names().select(file_no.alias("file_no"), "file_name")
    )

    correct, incorrect, same_error = item_types = range(3)
    file_block = floor(col("file_no") / block_size)
    other_block = col("other_block")
    tile = least(file_block, other_block) * num_blocks + greatest(
        file_block, other_block
    )
    index_in_tile = (
        col("file_no") % block_size
        + (file_block > other_block).cast("int") * block_size
    )
    item_offset = index_in_tile * len(item_types)
    outcome_item = named_struct(
        wrong_value=lit(None).cast("string"),
        item=item_offset + when(is_correct(), correct).otherwise(incorrect),
    )
    error_item = named_struct(wrong_value=col("value"), item=item_offset + same_error)
    items = when(is_correct(), array(outcome_item)).otherwise(
        array(outcome_item, error_item)
    )
    item_sets = (
        matched_ids(results, truth)
        .join(files, "file_name")
        .withColumn("other_block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .select(EVENT_ID, tile.alias("tile"), inline(items))
        .groupBy(EVENT_ID, "tile", "wrong_value")
        .agg(collect_list("item").alias("items"))
        .sortWithinPartitions("tile")
    )

    block_a = floor(col("tile") / num_blocks)
    block_b = col("tile") % num_blocks
    index_a, index_b = (
        floor(col(item) / len(item_types)) for item in ("item_a", "item_b")
    )
    belongs_to_tile = (block_a == block_b) | (
        (index_a < block_size) & (index_b >= block_size)
    )

    def count_ids(type_a: int, type_b: int) -> Column:
        a = col("item_a") % len(item_types)
        b = col("item_b") % len(item_types)
        return sum_if("together", (a == type_a) & (b == type_b))

    both_correct = count_ids(correct, correct)
    only_a = count_ids(correct, incorrect)
    only_b = count_ids(incorrect, correct)
    metrics = {
        "shared": both_correct + only_a + only_b + count_ids(incorrect, incorrect),
        "same_value": both_correct + count_ids(same_error, same_error),
        "only_a": only_a,
        "only_b": only_b,
        "mcnemar": try_divide(F.pow(only_a - only_b, 2), only_a + only_b),
    }
    return (
        count_pairs_by_tile(
            item_sets, min(num_blocks, 2) * block_size * len(item_types)
        )
        .filter(belongs_to_tile)
        .withColumn("a", block_a * block_size + index_a)
        .withColumn("b", block_b * block_size + index_b % block_size)
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(files.toDF("a", "file_a"), "a")
        .join(files.toDF("b", "file_b"), "b")
        .select("file_a", "file_b", *metrics)
    )


def select_members(
    results: ResultFiles, truth: ResultFiles, ensemble_size: int = 4
) -> DataFrame:
    """Greedily add the file that maximizes ensemble accuracy, returning one row per round.

    Events with identical votes and labels are first grouped into one pattern. Each round then
    scores all candidates in a single pass over the patterns.
    """
    file_vote = struct("file_name", _vote().alias("vote"))
    votes_by_event = (
        results.claims()
        .filter(_vote().isNotNull())
        .groupBy(EVENT_ID)
        .agg(sort_array(collect_list(file_vote)).alias("ballots"))
    )
    vote_patterns = materialize(
        truth.claims()
        .select(EVENT_ID, _vote().alias("truth"))
        .filter(isnotnull("truth"))
        .join(votes_by_event, EVENT_ID, "left")
        .groupBy("truth", "ballots")
        .agg(count("*").alias("events"))
    )
    # An empty ensemble predicts "absent" for every event.
    total, correct = vote_patterns.agg(
        sum_if("events", lit(True)), sum_if("events", col("truth") == 0)
    ).first()

    members, rounds = [], []
    while len(members) < ensemble_size:
        best = (
            _compute_candidate_gains(vote_patterns, results.names(), members)
            .orderBy(desc("gain"), "file_name")
            .first()
        )
        if best is None:
            break
        members.append(best.file_name)
        correct += best.gain
        rounds.append((len(members), best.file_name, total, correct))
    schema = "round_no int, file_name string, total bigint, correct bigint"
    return with_accuracy(create_local_df(vote_patterns.sparkSession, rounds, schema))


def _compute_candidate_gains(
    vote_patterns: DataFrame, files: DataFrame, members: list[str]
) -> DataFrame:
    """Compute the net gain in correct predictions from adding each file not yet in the ensemble."""
    member_votes = F.filter(
        "ballots", lambda file_vote: file_vote["file_name"].isin(members)
    )["vote"]
    yes_votes = col("yes")
    num_voters = col("voters")
    correct_before = (majority_vote(yes_votes, num_voters) == col("truth")).cast("int")
    correct_after = (
        majority_vote(yes_votes + col("vote"), num_voters + 1) == col("truth")
    ).cast("int")
    return (
        vote_patterns.withColumns(
            {"voters": size(member_votes), "yes": size(array_remove(member_votes, 0))}
        )
        .select("truth", "events", "voters", "yes", inline("ballots"))
        .select(
            "file_name",
            ((correct_after - correct_before) * col("events")).alias("gain"),
        )
        .unionByName(files.withColumn("gain", lit(0)))
        .filter(~col("file_name").isin(members))
        .groupBy("file_name")
        .agg(F.sum("gain").alias("gain"))
    )
