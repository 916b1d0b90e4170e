"""Column expressions for finding, formatting and replacing text spans.

A span is a struct with at least ``start`` and ``end`` fields. Offsets are zero-based code point
positions, and ``end`` is exclusive. All operations are row-local, so they need no shuffle. The cost
is roughly linear in the text length, even with a span every few characters.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number of context characters kept on each side of a match.
CONTEXT_CHARS = 32

_CHUNK_SIZE = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride at each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 0.5).cast("int"))
        return F.aggregate(exponents, array, scan_step)

    return let(
        values, lambda array: F.when(F.size(array) > 1, scan(array)).otherwise(array)
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with their ``value`` and context.

    ``before`` and ``after`` hold up to ``CONTEXT_CHARS`` characters, stopping at adjacent matches.
    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda acc, length: acc + length),
            lambda end, i: F.struct(
                (end - F.length(F.get(values, i))).alias("start"),
                end.alias("end"),
                F.get(values, i).alias("value"),
                F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound: build_spans(values, bound))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another and sort by start. Of equal ranges, keep the first listed."""
    keyed_spans = F.transform(
        spans,
        lambda span, i: F.struct(span["start"], -span["end"], i, span.alias("span")),
    )

    def drop_contained(sorted_spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: (i == 0) | (span["end"] > F.get(max_ends, i - 1)),
            )

        return let(prefix_scan(sorted_spans["end"], F.greatest), filter_by_end)

    return let(F.sort_array(keyed_spans)["span"], drop_contained)


def replace_spans(
    text: Column, spans: Column, substitute: Callable[[Column], Column]
) -> Column:
    """Replace each span retained by ``drop_nested_spans`` with ``substitute(span)``."""

    def rebuild_text(outer_spans: Column, chunks: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(outer_spans, i - 1)["end"])
            return F.concat(
                _chunked_substring(chunks, prev_end, span["start"]), substitute(span)
            )

        tail = F.substr(text, F.element_at(outer_spans, -1)["end"] + 1)
        return F.concat(F.array_join(F.transform(outer_spans, build_segment), ""), tail)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
    replaced = let(
        drop_nested_spans(spans), lambda s: let(chunks, lambda c: rebuild_text(s, c))
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def placeholder(span: Column) -> Column:
    """Return the span's uppercased ``kind`` in brackets, such as ``[EMAIL]``."""
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunks, as ``substr`` on the full text would scan from its start."""
    length = F.greatest(end - start, F.lit(0))
    covering_chunks = F.slice(
        chunks,
        (start / _CHUNK_SIZE).cast("int") + 1,
        (length / _CHUNK_SIZE).cast("int") + 2,
    )
    return F.substr(F.array_join(covering_chunks, ""), start % _CHUNK_SIZE + 1, length)
