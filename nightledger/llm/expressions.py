"""Helpers for array expressions that must run in near-linear time in the text length."""

import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_BITS = 10


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def running_totals(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix sums of an integer array, or with `F.greatest` its running maxima floored at 0.

    Uses a Hillis-Steele scan, doubling the stride each pass. Appending to an accumulator would copy it per element.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals,
            lambda total, index: combine(
                total, F.coalesce(F.get(totals, index - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)).cast("int"))
        return F.aggregate(levels, values, scan_step)

    return bind(numbers, scan)


def with_slicer(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return `func(slice_text)`, where `slice_text(start, end)` extracts a zero-based, half-open code point range.

    `substr` scans from the beginning of the string on every call, so the text is first split into short chunks.
    """

    def slice_text(chunks: Column, start: Column, end: Column) -> Column:
        first_chunk = F.shiftright(start, _CHUNK_BITS)
        last_chunk = F.shiftright(end, _CHUNK_BITS)
        joined_chunks = F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return F.substr(
            joined_chunks,
            start - F.shiftleft(first_chunk, _CHUNK_BITS) + 1,
            end - start,
        )

    chunked = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << _CHUNK_BITS}}}+"), 0)
    return bind(chunked, lambda chunks: func(partial(slice_text, chunks)))
