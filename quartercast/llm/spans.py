"""Find and replace text spans using built-in Spark functions, in near-linear time even for long texts.

A span has zero-based ``start`` (inclusive) and ``end`` (exclusive) offsets in code points. It also has byte offsets,
because Spark can slice binary data at an offset without scanning from the beginning.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartercast.llm.frames import let

SCAN_BLOCK = 256
CONTEXT_CHARS = 40


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregates of an integer array. Uses blocks because each append copies."""

    def accumulate(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan_block(values: Column, acc: Column, offset: Column) -> Column:
        block = F.aggregate(
            F.slice(values, offset + 1, SCAN_BLOCK), F.slice(acc, -1, 1), accumulate
        )
        return F.concat(acc, F.slice(block, 2, SCAN_BLOCK))

    def scan(values: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.size(values), F.lit(SCAN_BLOCK))
        return F.aggregate(
            offsets,
            F.array(F.lit(0)),
            lambda acc, offset: scan_block(values, acc, offset),
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``values`` and, if there are any, the unmatched text as ``gaps``."""

    def with_gaps(values: Column) -> Column:
        return F.struct(
            values.alias("values"),
            F.when(F.size(values) > 0, F.split(text, pattern)).alias("gaps"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def matches_to_spans(matches: Column) -> Column:
    """Convert :func:`find_matches` output to spans with a ``value`` and unmatched context ``before`` and ``after`` it."""
    values, gaps = matches["values"], matches["gaps"]

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        return prefix_scan(
            F.transform(values, lambda value, i: length_fn(gaps[i]) + length_fn(value)),
            add,
        )

    def build_span(ends: Column, value: Column, i: Column) -> Column:
        end, byte_end = ends[0][i + 1], ends[1][i + 1]
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            (byte_end - F.octet_length(value)).alias("byte_start"),
            byte_end.alias("byte_end"),
            value.alias("value"),
            F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
        )

    end_offsets = F.array(
        compute_end_offsets(F.length), compute_end_offsets(F.octet_length)
    )
    return let(
        end_offsets,
        lambda ends: F.transform(values, lambda value, i: build_span(ends, value, i)),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace every span in the text. Overlaps merge and use the earliest span's replacement, with ties in list order."""

    def rebuild_text(state: Column) -> Column:
        data = state["data"]
        sorted_edits = state["ordered"]
        max_ends = state["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(data, start + 1, end - start).cast("string")

        def render_edit(edit: Column, i: Column) -> Column:
            return F.when(
                edit["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], edit["start"]), edit["text"]),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_edits, render_edit),
            slice_text(F.element_at(max_ends, -1), F.length(data)),
        )

    def build_state(sorted_edits: Column) -> Column:
        max_ends = prefix_scan(sorted_edits["end"], F.greatest).alias("reach")
        return F.struct(
            text.cast("binary").alias("data"), sorted_edits.alias("ordered"), max_ends
        )

    def build_edit(span: Column, i: Column) -> Column:
        start = span["byte_start"].alias("start")
        end = span["byte_end"].alias("end")
        return F.struct(start, i.alias("listed"), end, replacement(span).alias("text"))

    sorted_edits_expr = F.sort_array(F.transform(spans, build_edit))
    return let(
        sorted_edits_expr,
        lambda edits: F.when(
            F.size(edits) > 0, let(build_state(edits), rebuild_text)
        ).otherwise(text),
    )
