"""Find, extract and replace text spans using only built-in Spark functions.

A span is a struct with ``start`` and ``end``. Every expression here runs in O(n log n) time in the text
length, regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    call_function,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

# The decoder strips one leading byte order mark, so prepend an extra one to preserve any in the text.
BYTE_ORDER_MARK = bytes.fromhex("0000feff")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array with an associative function, doubling the stride each pass."""

    def apply_scan_pass(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, index: when(
                index >= stride, combine(acc[index - stride], x)
            ).otherwise(x),
        )

    return bind_once(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, apply_scan_pass
        ),
    )


def match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``start``, ``end`` and ``value``.

    The pattern must never produce an empty match.
    """

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        return array_or_empty(
            size(matches) > 0,
            zip_with(matches, running(offset_deltas, lambda a, b: a + b), build_span),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def array_or_empty(condition: Column, values: Column) -> Column:
    """Evaluate ``values`` only where ``condition`` is true, and return an empty array otherwise."""
    return when(condition, values).otherwise(array())


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so that `slice_fixed_width` can seek in constant time, unlike ``substring`` on strings."""
    return encode(text, "UTF-32")


def slice_fixed_width(encoded_text: Column, start: Column, end: Column) -> Column:
    """Decode the output of `encode_fixed_width` between two character offsets, which may be out of bounds."""
    start = greatest(start, lit(0))
    byte_slice = substring(encoded_text, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(BYTE_ORDER_MARK), byte_slice), "UTF-32")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement(kind, removed_length)``. Spans must have a ``kind`` and may overlap.

    Spans fully contained in another span are skipped.
    """

    def to_sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("minus_end"),
            span["kind"].alias("kind"),
        )

    def rebuild_text(
        encoded_text: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_fragment(span: Column, index: Column) -> Column:
            removed_length = -span["minus_end"] - greatest(
                span["start"], max_ends[index]
            )
            preceding_text = slice_fixed_width(
                encoded_text, max_ends[index], span["start"]
            )
            return when(
                removed_length > 0,
                concat(preceding_text, replacement(span["kind"], removed_length)),
            )

        tail = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(sorted_spans, build_fragment), ""), tail)

    def apply_replacements(sorted_spans: Column) -> Column:
        ends = array_prepend(
            transform(sorted_spans, lambda span: -span["minus_end"]), 0
        )
        context = struct(
            encode_fixed_width(text).alias("wide"),
            running(ends, greatest).alias("done_until"),
        )
        return bind_once(
            context,
            lambda ctx: rebuild_text(ctx["wide"], sorted_spans, ctx["done_until"]),
        )

    return bind_once(
        sort_array(transform(spans, to_sort_key)),
        lambda arr: when(size(arr) > 0, apply_replacements(arr)).otherwise(text),
    )
