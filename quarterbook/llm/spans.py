"""Find and replace text spans with Spark built-in functions, in roughly linear time.

Spark has no function that returns all match positions, and ``substring`` scans a string from the
start. Positions are therefore derived from the lengths of the matches and the gaps between them,
and substrings are sliced from a fixed-width UTF-32 copy of the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions.arrays import exclusive_scan, let

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return each regex match's ``start``, ``end`` and ``value``. Matches must be non-empty."""

    def build_spans(matches: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern), matches, lambda a, b: F.length(F.concat(a, b))
        )
        ends = F.slice(
            exclusive_scan(lengths, lambda acc, x: acc + x), 2, F.size(matches)
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a ``slice_text(start, end)`` function for random access to the text."""

    def make_slicer(utf32: Column) -> Callable[[Column, Column], Column]:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading BOM, so prepend one to preserve any in the text itself.
            sliced = F.substring(
                utf32, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), sliced), "UTF-32")

        return slice_text

    return let(F.encode(text, "UTF-32"), lambda utf32: body(make_slicer(utf32)))


def max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end of the spans preceding each span. Spans must be sorted by start."""
    return exclusive_scan(spans["end"], lambda acc, x: F.greatest(acc, x))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``, skipping spans fully covered by earlier ones."""

    def rebuild_text(slice_text: Callable[[Column, Column], Column]) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            replacement = F.when(span.end > prev_end, span.replacement)
            return F.concat_ws("", slice_text(prev_end, span.start), replacement)

        suffix = slice_text(
            F.coalesce(F.array_max(spans["end"]), F.lit(0)), F.length(text)
        )
        return F.concat_ws(
            "", F.zip_with(spans, max_preceding_ends(spans), build_segment), suffix
        )

    return with_text_slicer(text, rebuild_text)
