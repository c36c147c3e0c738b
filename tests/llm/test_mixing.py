"""Tests for source mixing: targets against a reference implementation, and sampled copy counts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldmark.frames import create_local_df
from fieldmark.llm.mixing import sample_copy_counts, explode_copies
from fieldmark.llm.queries import source_mix
from tests.llm.corpus import write_table


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        share = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if share * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: share * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def test_sources_reach_their_capped_targets(spark, tmp_path):
    counts = {
        "Z": 30,
        "a": 9000,
        "b": 2000,
        "c": 1900,
        "￿": 900,
        "😀": 3000,
        None: 2500,
    }
    sources = [name for name, count in counts.items() for _ in range(count)]
    docs = [(n, "word\t" * (1 + n % 7), None, name) for n, name in enumerate(sources)]
    docs += [(-1, None, None, "empty"), (-2, " \n", None, "empty")]
    docs += [
        (-3, "a\xa0b " * 20_000, None, "a"),
        (None, "two words", None, "b"),
        docs[0],
    ]
    tables_dir = write_table(
        tmp_path, "documents", docs, ("rate", "size", "copies", "weight")
    )
    doc_sizes = {
        doc[0]: len(re.findall(r"[^\x20\x09-\x0D]+", doc[1] or "")) for doc in docs
    }
    source_by_doc = {doc[0]: doc[3] for doc in docs}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs:
        source_sizes[doc[3]] += doc_sizes[doc[0]]
    targets = compute_redistributed_targets(source_sizes)

    rows = source_mix(spark, tables_dir).collect()
    assert len(rows) == len(docs)
    for row in rows:
        source = source_by_doc[row.doc_id]
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert row.taken == row.copies * row.size
        assert abs(row.copies - row.target / (source_sizes[source] or 1)) < 1
        sampled_sizes[source] += row.taken
    assert sampled_sizes["Z"] == 3 * source_sizes["Z"]
    for name in set(source_sizes) - {"a"}:
        assert sampled_sizes[name] == pytest.approx(targets[name], rel=0.05)


def test_sampling_is_deterministic_for_a_given_seed(spark):
    docs = spark.range(3000).select(
        col("id").alias("doc_id"), (col("id") % 3).alias("source")
    )
    rates = create_local_df(spark, [(0, 0.25), (1, 2.5)], "source long, rate double")

    def sample_mix(df, seed):
        exploded_df = explode_copies(sample_copy_counts(df, rates, seed=seed))
        return sorted(
            map(tuple, exploded_df.select("source", "doc_id", "copy").collect())
        )

    baseline = sample_mix(docs, 1)
    assert baseline == sample_mix(docs.repartition(5), 1) != sample_mix(docs, 2)
    assert len(set(baseline)) == len(baseline)
    assert Counter(row[0] for row in baseline) == pytest.approx(
        {0: 250, 1: 2500}, abs=50
    )


def test_sources_with_duplicate_or_null_ids_reach_their_targets(spark, tmp_path):
    ids = {"a": 7, "b": None}
    docs = [(ids[name], f"text {n}", None, name) for name in ids for n in range(4000)]
    mix_df = source_mix(spark, write_table(tmp_path, "documents", docs, ("key",)))
    totals = (
        mix_df.groupBy("doc_id", "target").agg(F.sum("taken").alias("taken")).collect()
    )
    assert len(totals) == 2
    for row in totals:
        assert row.taken == pytest.approx(row.target, rel=0.05)
