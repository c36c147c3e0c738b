"""Toxicity scoring trained on positive (confirmed toxic) and unlabelled texts, without negatives.

Spark counts word features over all distinct texts and selects those that are far more frequent
among the positives. A classifier on those features is then fitted in NumPy, on bounded samples,
using non-negative positive-unlabelled (nnPU) learning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, greatest, lit, log, xxhash64

from fieldmark.llm.lookups import with_join_hint
from fieldmark.llm.positive_unlabelled import BIAS, fit_weights, sigmoid
from fieldmark.llm.sampling import uniform
from fieldmark.llm.word_features import FEATURE_BITS, feature_mask, extract_features
from fieldmark.sources.scratch import materialize

# Minimum log-likelihood ratio for selecting a feature, equivalent to three standard deviations.
# A higher threshold drops words from rare languages, and a lower one admits false positives.
MIN_EVIDENCE = 4.5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier holding sorted hashed word features, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        positives: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        text: str = "text",
        max_fit_rows: int = 50_000,
        seed: int = 42,
    ) -> "ToxicityModel":
        """Fit on toxic ``positives`` and ``unlabelled`` texts, whose toxic fraction is ``prior``.

        Texts are deduplicated, so ``prior`` is a fraction of the distinct texts. Null is treated
        as empty. Feature selection uses all texts and keeps every feature that meets the
        thresholds. Weights are fitted on a hash-based sample of about ``max_fit_rows`` texts from
        each table. If either table is empty or the prior is 0, every score is 0.
        """
        if not 0 <= prior <= 1:
            raise ValueError("The class prior must be from 0 to 1")
        text_or_empty = coalesce(col(text), lit("")).alias("text")
        positives = materialize(positives.select(text_or_empty).distinct())
        unlabelled = _deduplicate_texts(unlabelled.select(text_or_empty))
        sizes = positives.count(), unlabelled.count()
        if not prior or 0 in sizes:
            return cls(np.zeros(0, np.int32), np.zeros(0), -np.inf)

        mask = feature_mask(
            _select_toxic_features(positives, unlabelled, *sizes, prior)
        )
        random_value = uniform(seed, col("text"))
        samples = [
            _count_feature_sets(texts.filter(random_value * size < max_fit_rows), mask)
            for texts, size in zip((positives, unlabelled), sizes)
        ]
        training_data = pa.concat_tables(samples).combine_chunks()
        counts = training_data["count"].to_numpy()
        is_positive = np.arange(len(training_data)) < len(samples[0])
        positive_counts = counts * is_positive
        unlabelled_counts = counts * ~is_positive
        features, column_indices = np.unique(
            pc.list_flatten(training_data["features"]), return_inverse=True
        )
        weights = fit_weights(
            pc.list_parent_indices(training_data["features"]).to_numpy(),
            column_indices,
            positive_counts / max(positive_counts.sum(), 1),
            unlabelled_counts / max(unlabelled_counts.sum(), 1),
            prior,
            penalty=0.02 * prior / max(positive_counts.sum(), 1),
            seed=seed,
        )
        return cls(features[weights > 0], weights[weights > 0], BIAS)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` in [0, 1] for each full text, and ``predicted``: 1 if ``score >= 0.5``.

        Null and empty texts get the minimum possible score, which is below 0.5. Scores are
        deterministic and not normalized by length. All rows are preserved without a shuffle, so
        empty input returns no rows. Other columns pass through, but existing ``score`` and
        ``predicted`` columns are overwritten.
        """

        @arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            mask = feature_mask(self.features)
            for texts in batches:
                margins = map(self._margins, extract_features(texts, mask))
                yield pa.array(sigmoid(np.concatenate([[], *margins])))

        scored = docs.withColumn("score", score_batches(text))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def _margins(self, present: pa.ListArray) -> np.ndarray:
        weights = self.weights[np.searchsorted(self.features, present.flatten())]
        return self.bias + np.bincount(
            present.value_parent_indices(), weights, len(present)
        )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate on ``text``, comparing full texts only where their hash occurs more than once."""
    hashed = texts.withColumn("hash", xxhash64("text"))
    counts = hashed.groupBy("hash").count()
    duplicate_hashes = with_join_hint(
        materialize(counts.filter(col("count") > 1).select("hash"))
    )
    deduplicated = materialize(
        hashed.join(duplicate_hashes, "hash", "left_semi").select("text").distinct()
    )
    return (
        hashed.join(duplicate_hashes, "hash", "left_anti")
        .select("text")
        .union(deduplicated)
    )


def _select_toxic_features(
    positives: DataFrame,
    unlabelled: DataFrame,
    num_positives: int,
    num_unlabelled: int,
    prior: float,
) -> np.ndarray:
    """Select all statistically significant features estimated to occur mostly in toxic texts."""
    positive_counts = materialize(
        _document_frequencies(positives)
        .filter("texts > 1")
        .withColumnRenamed("texts", "confirmed")
    )
    # Safe to collect: there are at most 2 ** FEATURE_BITS distinct hashed features.
    candidates = positive_counts.select("feature").toArrow()["feature"].to_numpy()
    counts = _document_frequencies(unlabelled, feature_mask(candidates)).join(
        positive_counts, "feature", "right"
    )

    positive_freq = col("confirmed")
    unlabelled_freq = greatest("texts", lit(1))
    positive_fraction = num_positives / (num_positives + num_unlabelled)

    def compute_llr_term(observed: Column, fraction: float) -> Column:
        return observed * log(observed / ((positive_freq + unlabelled_freq) * fraction))

    llr = compute_llr_term(positive_freq, positive_fraction) + compute_llr_term(
        unlabelled_freq, 1 - positive_fraction
    )
    toxic_fraction = (
        prior * (positive_freq / num_positives) / (unlabelled_freq / num_unlabelled)
    )
    selected = counts.filter((llr >= MIN_EVIDENCE) & (toxic_fraction >= 0.5))
    return selected.select("feature").toArrow()["feature"].to_numpy()


def _document_frequencies(
    texts: DataFrame, mask: np.ndarray | None = None
) -> DataFrame:
    """Count the ``texts`` containing each ``feature``, pre-aggregating within each partition."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FEATURE_BITS, np.int32)
        for batch in batches:
            for feature_lists in extract_features(batch["text"], mask):
                np.add.at(counts, feature_lists.flatten().to_numpy(), np.int32(1))
        features = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch({"feature": features, "texts": counts[features]})

    partial_counts = texts.select("text").mapInArrow(
        count_features, "feature int, texts int"
    )
    return partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts"))


def _count_feature_sets(sample: DataFrame, mask: np.ndarray) -> pa.Table:
    """Return each distinct set of selected ``features`` and its ``count``, sorted by hash."""

    @arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        chunks = pa.chunked_array(extract_features(texts, mask), pa.list_(pa.int32()))
        return chunks.combine_chunks()

    set_counts = (
        sample.select(featurize("text").alias("features")).groupBy("features").count()
    )
    return (
        set_counts.withColumn("order", xxhash64("features")).toArrow().sort_by("order")
    )
