"""Column expressions for finding text spans by regex and replacing them.

Offsets are zero-based code point indices, and a span's end is exclusive. All operations run in
roughly linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    array_sort,
    call_function,
    concat,
    element_at,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

# Maximum number of characters before a match to keep as its context.
CONTEXT_CHARS = 80


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def get_levels(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(values, lambda array: aggregate(get_levels(array), array, scan_step))


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, ``end``, ``value`` and ``before``.

    ``before`` is the preceding context and never extends into the previous match. The pattern must
    not produce zero-length matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, add),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern))
        return let(gaps, lambda bound: build_spans(matches, bound))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``marker(span)``. Overlapping spans share one marker."""
    sorted_spans = array_sort(
        transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                marker(span).alias("marker"),
            ),
        )
    )

    def rebuild_text(chars: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        segments = transform(
            spans,
            lambda span, i: when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), span["marker"]),
            ),
        )
        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(segments, ""), suffix)

    def apply_replacements(spans: Column) -> Column:
        max_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
        return let(
            max_ends,
            lambda ends: let(
                split(text, ""), lambda chars: rebuild_text(chars, spans, ends)
            ),
        )

    return when(size(spans) > 0, let(sorted_spans, apply_replacements)).otherwise(text)
