"""Extract the main text of a web page as the contiguous token span with the highest total score.

Words have positive scores and tags have negative scores, so the best span covers text-dense regions
and ends where markup dominates (Pasternack and Roth, 2009). Weights are learned from labelled
pages. Given the probability ``s`` that a token is in the main text, a tag scores ``log(s)`` and one
sentence of words scores ``-log(1 - s)``. The probability starts from a prior for the token's kind
and is updated with any observed counts for its name and context.
"""

import logging
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_distinct, desc, xxhash64

from fieldmark.llm.markup import CONTENT_TAG_RANKS, Token, block_texts, tokenize
from fieldmark.llm.sampling import uniform
from fieldmark.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_FEATURES = 10_000
WORDS_PER_SENTENCE = 15

# Prior probability that each token kind is main text, and the prior's pseudo-count in tags.
_PRIOR_PROBABILITIES = {
    "word": 0.85,
    "link word": 0.1,
    "inline": 0.9,
    "prose": 0.98,
    "box": 0.8,
    "container": 0.001,
}
_PRIOR_STRENGTH = 20
_LOWEST_SHARE = 0.001
_HIGHEST_WORD_SHARE = 0.9
_HIGHEST_TAG_SHARE = 0.999

_CONTENT_TAG_PATTERN = rf"(?i)<(?:{'|'.join(CONTENT_TAG_RANKS)})(?![\w-])"

# A token's kind, name and section, and whether it is in the page's top-ranked content tag, if any.
TokenAttributes = tuple[str, str, str, str]


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model that stores (main text count, total count) for each feature."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, html: str = "html", text: str = "text"
    ) -> "TokenWeights":
        """Fit the model on pages labelled with their main ``text``, one line per block.

        Pages with a null or empty value in either column are ignored. The model keeps the
        ``MAX_FEATURES`` most frequent features; the rest fall back to the prior.
        """

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inside, total = Counter(), Counter()
                for page, main_text in zip(*batch.columns):
                    tokens = tokenize(page.as_py())
                    region = _find_labelled_region(tokens, main_text.as_py() or "")
                    for i, attrs in enumerate(
                        _token_attributes(tokens) if region else ()
                    ):
                        sizes = dict.fromkeys(_token_features(attrs), _size(tokens[i]))
                        total.update(sizes)
                        inside.update(sizes if i in region else ())
                if total:
                    columns = (
                        list(total),
                        [inside[name] for name in total],
                        list(total.values()),
                    )
                    yield pa.record_batch(
                        dict(zip(("feature", "inside", "total"), columns))
                    )

        counts_df = (
            labelled_df.select(html, text)
            .mapInArrow(count_features, "feature string, inside long, total long")
            .groupBy("feature")
            .agg(F.sum("inside").alias("inside"), F.sum("total").alias("total"))
            .orderBy(desc("total"), "feature")
            .limit(MAX_FEATURES)
        )
        return cls(
            {feature: (inside, total) for feature, inside, total in counts_df.collect()}
        )

    def weight(self, attrs: TokenAttributes) -> float:
        """Return the score of one word (positive) or one tag (negative)."""
        prob = _PRIOR_PROBABILITIES[attrs[0]]
        is_word = attrs[0].endswith("word")
        for feature, max_evidence in _token_features(attrs).items():
            if feature in self.counts:
                inside, total = self.counts[feature]
                evidence = min(
                    total / WORDS_PER_SENTENCE if is_word else total, max_evidence
                )
                prob += (
                    (inside / max(total, 1) - prob)
                    * evidence
                    / (evidence + _PRIOR_STRENGTH)
                )
        prob = max(prob, _LOWEST_SHARE)
        if is_word:
            return -math.log(1 - min(prob, _HIGHEST_WORD_SHARE)) / WORDS_PER_SENTENCE
        return math.log(min(prob, _HIGHEST_TAG_SHARE))

    def extract(self, pages_df: DataFrame, html: str = "html") -> DataFrame:
        """Add each page's main ``text``, one line per block in page order, without a shuffle.

        Character references are decoded and whitespace is collapsed. Null pages and pages with only
        boilerplate get an empty string. Ties go to the first span. Pages are never truncated,
        duplicate rows are preserved, and empty input returns no rows. Other columns pass through,
        but an existing ``text`` column is overwritten.
        """

        @arrow_udf("string")
        def main_text_udf(batch: pa.Array) -> pa.Array:
            texts, weight = [], cache(self.weight)
            for page in batch:
                tokens = tokenize(page.as_py())
                region = find_max_subarray(
                    map(mul, map(weight, _token_attributes(tokens)), map(_size, tokens))
                )
                selected_tokens = (tokens[i] for i in _expand_to_blocks(tokens, region))
                texts.append("\n".join(block_texts(selected_tokens).values()))
            return pa.array(texts, pa.string())

        return pages_df.withColumn("text", main_text_udf(html))


def label_by_markup(
    pages_df: DataFrame, html: str = "html", max_pages: int = 2_000, seed: int = 42
) -> DataFrame:
    """Label pages automatically, using their ``<article>`` or ``<main>`` content as ``text``.

    Returns a hash-based sample of about ``max_pages`` distinct tagged pages, or all of them if
    there are fewer. Duplicates and untagged pages do not reduce the sample size.
    """

    @arrow_udf("string")
    def tagged_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_tagged_content(tokenize(page.as_py())) for page in batch],
            pa.string(),
        )

    pages_df = pages_df.select(col(html).alias("html")).filter(
        col("html").rlike(_CONTENT_TAG_PATTERN)
    )
    rate = max_pages / max(pages_df.agg(count_distinct(xxhash64("html"))).first()[0], 1)
    while True:
        sample_df = pages_df.filter(uniform(seed, col("html")) < rate).distinct()
        labelled_df = materialize(
            sample_df.withColumn("text", tagged_text_udf("html"))
        ).filter("text != ''")
        if (num_labelled := labelled_df.count()) >= 0.9 * max_pages or rate >= 1:
            break
        # Some matching tags yield no text because they are empty or in a script or boilerplate.
        rate *= max_pages / max(num_labelled, 1)
    if not num_labelled:
        log.warning(
            "No page marks its main text, so there is nothing to learn weights from"
        )
    return labelled_df


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the range of the first maximum-sum subarray, empty if no score is positive."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = i + 1, 0.0
        elif running_sum > best_sum:
            best_range = range(start, i + 1)
            best_sum = running_sum
    return best_range


def _best_content_rank(tokens: list[Token]) -> int:
    ranks = (token.mark for token in tokens if token.text and not token.text.isspace())
    return max(ranks, default=0)


def _extract_tagged_content(tokens: list[Token]) -> str:
    rank = max(_best_content_rank(tokens), 1)
    return "\n".join(
        block_texts(token for token in tokens if token.mark == rank).values()
    )


def _token_attributes(tokens: list[Token]) -> list[TokenAttributes]:
    rank = _best_content_rank(tokens)
    labels = ("unmarked", "marked") if rank else ("", "")
    return [
        (token.kind, token.name, token.section, labels[token.mark == rank])
        for token in tokens
    ]


def _token_features(attrs: TokenAttributes) -> dict[str, float]:
    """Map a token's features, ordered from least to most informative, to their evidence caps.

    Sites use the same elements for different purposes, so a name alone never overrides the prior.
    """
    kind, name, section, content_label = attrs
    features = {f"{kind} {name}": 3 * _PRIOR_STRENGTH}
    if section:
        features |= dict.fromkeys(
            [f"{kind} in {section}", f"{kind} {name} in {section}"], math.inf
        )
    if content_label:
        features |= dict.fromkeys(
            [content_label, f"{content_label} {kind} {name}"], math.inf
        )
    return features


def _size(token: Token) -> int:
    """Return the word count, or 1 for a tag. Unspaced text counts ten characters as one word."""
    if token.text is None:
        return 1
    words = token.text.split()
    return max(len(words), len(words[0]) // 10) if words else 0


def _expand_to_blocks(tokens: list[Token], region: range) -> range:
    """Expand the region to block boundaries so that sentences are not truncated at links."""
    if not region:
        return region
    blocks = [token.block for token in tokens]
    return range(
        bisect_left(blocks, blocks[region[0]]), bisect_right(blocks, blocks[region[-1]])
    )


def _find_labelled_region(tokens: list[Token], main_text: str) -> range:
    """Return the token range that best matches the lines of the page's labelled main text."""
    lines = set(main_text.split("\n"))
    signs = {
        block: 1 if text in lines else -1 for block, text in block_texts(tokens).items()
    }

    def match_score(token: Token) -> float:
        if token.text is None:
            # Boundary tie-breaker: include the text's own tags but not the surrounding ones.
            return (
                0.001 * signs.get(token.block, 1)
                if token.kind in ("inline", "prose")
                else -0.01
            )
        return signs.get(token.block, 0) * len(token.text)

    return find_max_subarray(map(match_score, tokens))
