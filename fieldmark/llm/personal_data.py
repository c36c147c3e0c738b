"""Detect PII by bootstrapping context patterns from identifiers with a known format.

A *pattern* is the one or two words before an identifier, such as "call me". Seeds are identifiers
that pass strict validation, and form the initial trusted set. A pattern's confidence measures how
often it precedes a trusted identifier across the corpus. Candidates that follow high-confidence
patterns become trusted and can support further patterns. Every occurrence of a trusted identifier
is then flagged.

All logic uses DataFrame expressions, so no Python runs on the executors. Materialized tables store
digests of identifiers, never the raw values.
"""

import itertools
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    format_string,
    get,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    md5,
    mode,
    posexplode_outer,
    product,
    regexp_extract_all,
    size,
    struct,
    transform,
    upper,
)

from fieldmark.llm import identifiers
from fieldmark.llm.lookups import join_lookup, apply_bloom_filter, unique_column_name
from fieldmark.llm.spans import let, replace_spans, prefix_scan
from fieldmark.sources.scratch import materialize

log = logging.getLogger(__name__)

PII_TYPES = tuple(identifiers.SEED_RULES)

_WORD_PATTERN = r"\p{L}+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for trust propagation.

    A pattern needs ``min_support`` distinct trusted identifiers and ``min_confidence``. Each
    occurrence before an ordinary word adds a penalty of 1, and each unclassified identifier adds
    ``unknown_weight``. Identifiers are counted once, so duplicate documents add no trust.

    Propagation runs until no new identifiers are discovered, unless ``iterations`` sets a limit.
    """

    iterations: int | None = None
    min_support: int = 3
    min_confidence: float = 0.6
    unknown_weight: float = 0.25


def find_personal_data(
    docs_df: DataFrame,
    text: str = "text",
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans`` with the ``start``, ``end``, ``kind`` and ``discovered`` flag of each match.

    Spans are sorted by kind in ``PII_TYPES`` order, then by start. All seeds are kept, even if
    seeds of different kinds overlap. A discovered span never overlaps a seed and takes the kind of
    its highest-confidence pattern; ties go to the last kind alphabetically. Null and empty texts
    have no spans, identical texts have identical spans, and texts are never truncated. Each input
    row produces one output row, so empty input returns no rows. Other columns pass through, but an
    existing ``spans`` column is overwritten.
    """
    texts_df = docs_df.select(col(text).alias("text"))
    mentions_df = materialize(_extract_mentions(texts_df))
    discovered_df = propagate_trust(
        _build_pattern_graph(mentions_df, texts_df, bootstrap), bootstrap
    )

    def to_span(match: Column, is_discovered: bool) -> Column:
        return struct(
            array_position(lit(list(PII_TYPES)), match["kind"]).alias("rank"),
            *(match[name].alias(name) for name in ("start", "end", "kind")),
            lit(is_discovered).alias("discovered"),
        )

    discovered_col = unique_column_name(docs_df, "added")
    discovered_spans_df = materialize(
        mentions_df.filter(isnull("kind"))
        .drop("kind")
        .join(discovered_df, "instance")
        .groupBy("digest")
        .agg(
            collect_set(to_span(struct("start", "end", "kind"), True)).alias(
                discovered_col
            )
        )
    )
    seed_spans = transform(
        identifiers.find_seed_matches(col(text)), lambda seed: to_span(seed, False)
    )
    spans = array_sort(flatten(array_compact(array(seed_spans, col(discovered_col)))))
    return (
        join_lookup(docs_df, discovered_spans_df, digest=md5(text))
        .withColumn("spans", transform(spans, lambda span: span.dropFields("rank")))
        .drop(discovered_col)
    )


def redact_text(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Null text stays null."""
    return replace_spans(
        text, spans, lambda span: format_string("[%s]", upper(span["kind"]))
    )


def propagate_trust(graph_df: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Alternate between scoring patterns and instances, and return the discovered instances.

    ``graph_df`` has one row per (``pattern``, ``instance``) edge, with the instance's ``kind`` if
    it is a seed, and the pattern's ``instances`` and ``misses`` counts.
    """
    seeds_df = graph_df.filter(isnotnull("kind")).withColumn("confidence", lit(1.0))
    candidates_df = graph_df.filter(isnull("kind")).drop("kind")
    trust = F.sum(col("confidence").cast("decimal(10, 9)"))
    support = F.count("*")
    penalty = col("misses") + bootstrap.unknown_weight * (col("instances") - trust) + 1

    trusted_df, prev_count = seeds_df, 0
    # The loop terminates because trust never decreases and the set of instances is finite.
    for iteration in itertools.count(1):
        patterns_df = (
            trusted_df.groupBy("pattern", "instances", "misses")
            .agg(
                (trust / (trust + penalty)).alias("confidence"),
                support.alias("support"),
                mode("kind", deterministic=True).alias("kind"),
            )
            .filter(col("support") >= bootstrap.min_support)
            .filter(col("confidence") >= bootstrap.min_confidence)
        )
        discovered_df = materialize(
            candidates_df.select("pattern", "instance")
            .join(patterns_df, "pattern")
            .groupBy("instance")
            .agg(
                (1 - product(1 - col("confidence"))).alias("confidence"),
                F.max(struct("confidence", "kind"))["kind"].alias("kind"),
            )
        )
        if (count := discovered_df.count()) == prev_count:
            break
        if bootstrap.iterations is not None and iteration >= bootstrap.iterations:
            log.warning(
                "Identifiers were still being discovered at the limit of %d hops",
                iteration,
            )
            break
        trusted_df = seeds_df.unionByName(candidates_df.join(discovered_df, "instance"))
        prev_count = count
    return discovered_df


def _extract_mentions(texts_df: DataFrame) -> DataFrame:
    """Return one row per seed and per candidate that overlaps no seed, with its patterns."""

    def drop_overlaps(matches: Column) -> Column:
        def is_disjoint(max_ends: Column, match: Column, i: Column) -> Column:
            next_start = coalesce(get(matches, i + 1)["start"], match["end"])
            return (max_ends[i] <= match["start"]) & (match["end"] <= next_start)

        return let(
            prefix_scan(array_prepend(matches["end"], 0), greatest),
            lambda max_ends: F.filter(
                matches,
                lambda match, i: isnotnull(match["kind"])
                | is_disjoint(max_ends, match, i),
            ),
        )

    text = col("text")
    sorted_matches = array_sort(
        concat(
            identifiers.find_seed_matches(text),
            identifiers.find_candidate_matches(text),
        )
    )
    context_words = _extract_words(col("before"))
    # Use an outer generator so that Catalyst does not recompute the array for an emptiness check.
    return (
        texts_df.select(
            md5(text).alias("digest"), let(sorted_matches, drop_overlaps).alias("found")
        )
        .select("digest", inline_outer("found"))
        .filter(isnotnull("start"))
        .select(
            "digest",
            "start",
            "end",
            "kind",
            md5(lower("value")).alias("instance"),
            let(context_words, lambda words: _patterns(words, size(words) - 1)).alias(
                "patterns"
            ),
        )
    )


def _build_pattern_graph(
    mentions_df: DataFrame, texts_df: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Build the graph for ``propagate_trust``, pruning patterns that cannot meet the thresholds."""
    edges_df = materialize(
        mentions_df.select(
            explode(array_compact("patterns")).alias("pattern"), "instance", "kind"
        )
        .groupBy("pattern", "instance")
        .agg(F.max("kind").alias("kind"), F.count("*").alias("mentions"))
    )
    supported_df = materialize(
        edges_df.groupBy("pattern")
        .agg(F.count("*").alias("instances"), F.sum("mentions").alias("mentions"))
        .filter(col("instances") >= bootstrap.min_support)
    )
    ngrams_df = (
        texts_df.select(_extract_words(col("text")).alias("words"))
        .select("words", posexplode_outer("words"))
        .select(explode(_patterns(col("words"), col("pos"))).alias("pattern"))
    )
    counts_df = (
        apply_bloom_filter(ngrams_df, supported_df, "pattern")
        .groupBy("pattern")
        .count()
    )
    misses = greatest(col("count") - col("mentions"), lit(0))
    max_confidence = col("instances") / (col("instances") + col("misses") + 1)
    eligible_df = (
        supported_df.join(counts_df, "pattern")
        .select("pattern", "instances", misses.alias("misses"))
        .filter(max_confidence >= bootstrap.min_confidence)
    )
    return materialize(
        edges_df.drop("mentions").join(materialize(eligible_df), "pattern")
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _patterns(words: Column, end_index: Column) -> Column:
    """Return the unigram and bigram patterns that end at ``end_index``."""
    word = get(words, end_index)
    return array(word, concat(get(words, end_index - 1), lit(" "), word))
