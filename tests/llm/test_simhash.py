"""Test SimHash fingerprints and near-duplicate clusters against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fieldmark.frames import create_local_df
from fieldmark.llm.queries import simhash_duplicates
from fieldmark.llm.simhash import find_near_duplicate_edges, drop_near_duplicates
from tests.llm.corpus import (
    get_component_min_ids,
    generate_text,
    read_rows,
    write_table,
)


def compute_reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = Counter(
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))
    )
    hashes = {
        xxhash.xxh64_intdigest(shingle.encode(), 42): n
        for shingle, n in shingles.items()
        if shingle
    }
    bit_counts = (
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    )
    return sum(
        1 << bit
        for bit, count in enumerate(bit_counts)
        if 2 * count > sum(hashes.values())
    )


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)


def test_clusters_match_brute_force(spark, small_tables, tmp_path):
    texts = [row["text"] for row in read_rows(small_tables, "documents")]
    texts += [f"{generate_text(1, 1500)} {generate_text(n, 2)}" for n in range(30)]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one\x0btwo",
        "É a b",
        "é\xa0a b",
        "x y z " * 50_000 + "w",
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, generate_text(9)),
        (None, texts[4]),
        (None, generate_text(8)),
    ]
    tables = write_table(tmp_path, "documents", rows, ("node", "label", "fingerprint"))

    ids = [row[0] for row in rows]
    fingerprints = [compute_reference_simhash(row[1]) for row in rows]
    components = get_component_min_ids(
        ids, find_pairs_within_hamming_distance(fingerprints, 2)
    )
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), components)
    assert Counter(map(tuple, simhash_duplicates(spark, tables).collect())) == Counter(
        expected
    )
    assert len(set(components)) < len(set(fingerprints))


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_oversized_shards_preserve_connected_components(spark, distance):
    rng = random.Random(distance)
    centre = -rng.getrandbits(63)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 63, 2), 4)) for _ in range(700)
    )
    fingerprints = sorted(
        {centre ^ mask for mask in flip_masks}
        | {rng.getrandbits(63) for _ in range(100)}
    )
    nodes_df = create_local_df(spark, zip(fingerprints), "node long")
    edges = find_near_duplicate_edges(nodes_df, distance, max_shard_rows=40).collect()
    actual = get_component_min_ids(
        fingerprints, (map(fingerprints.index, edge) for edge in edges)
    )
    assert actual == get_component_min_ids(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", [4, 5, 6, 7])
def test_near_duplicates_match_regardless_of_which_bytes_differ(spark, distance):
    rng, fingerprints = random.Random(distance), []
    for byte_positions in combinations(range(8), distance):
        base = rng.getrandbits(63)
        fingerprints += [
            base,
            base ^ sum(1 << 8 * i + rng.randrange(7) for i in byte_positions),
        ]
    edges = find_near_duplicate_edges(
        create_local_df(spark, zip(fingerprints), "node long"), distance
    ).collect()
    actual = get_component_min_ids(
        fingerprints, (map(fingerprints.index, edge) for edge in edges)
    )
    assert actual == get_component_min_ids(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (5, generate_text(1)),
        (4, generate_text(1).upper()),
        (None, generate_text(1)),
        (6, generate_text(2)),
        (6, generate_text(2)),
    ]
    rows += [
        (7, generate_text(3)),
        (7, generate_text(4)),
        (None, generate_text(5)),
        (None, generate_text(5)),
        (9, None),
        (8, ""),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string").selectExpr(
        "*", "1 AS label"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = [rows[i] for i in (1, 3, 5, 6, 7, 10)]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, 1) for row in expected
    )
