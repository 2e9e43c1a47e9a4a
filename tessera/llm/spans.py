"""Locating pattern matches in text with built-in column functions only.

``regexp_extract_all`` gives the matches and ``split`` the gaps between them, so
a running total of their lengths gives every match's position without a UDF.
Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:bigint,rank:int,kind:string,end:bigint,score:double>>"
MATCH_TYPE = "array<struct<start:bigint,end:bigint,value:string,before:string>>"
CONTEXT_CHARS = 40
_BLOCK = 256


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def running_totals(numbers: Column) -> Column:
    """Running totals of a non-empty ``array<bigint>``.

    Totals are built in blocks, so the cost of growing arrays stays small even
    for a text with hundreds of thousands of matches.
    """
    def last(a: Column) -> Column:
        return F.element_at(a, -1)

    def within(block: Column, base: Column) -> Column:
        totals = F.aggregate(block, F.array(base), lambda out, x: F.concat(out, F.array(last(out) + x)))
        return F.slice(totals, F.lit(2), F.size(block))

    count = F.size(numbers)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((count - 1) / _BLOCK).cast("int")),
                         lambda b: F.slice(numbers, b * _BLOCK + 1, F.lit(_BLOCK)))
    nested = F.aggregate(blocks, F.array(F.array(F.lit(0).cast("bigint"))),
                         lambda out, block: F.concat(out, F.array(within(block, last(last(out))))))
    return F.slice(F.flatten(nested), F.lit(2), count)


def find_matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern``: position, value and the text just before.

    The pattern must not match the empty string.  A null text has no matches.
    """
    def locate(found: Column) -> Column:
        gaps, values = found["gaps"], found["values"]
        pairs = F.zip_with(values, F.slice(gaps, F.lit(1), F.size(values)),
                           lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        steps = F.transform(pairs, lambda p: (F.length(p["value"]) + F.length(p["gap"])).cast("bigint"))
        return F.zip_with(pairs, running_totals(steps), lambda p, end: F.struct(
            (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"),
            F.substring(p["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before")))

    found = F.struct(F.split(text, pattern, -1).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))
    return F.when(text.rlike(pattern), bind(found, locate)).otherwise(F.array().cast(MATCH_TYPE))


def merge_spans(per_kind: list[Column]) -> Column:
    """All kinds' spans in one array, by start and then by the kinds' order."""
    return F.array_sort(F.concat(*per_kind))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def spans_text(spans: Column, kinds: list[str] | None = None) -> Column:
    """``kind:start:end`` of the spans (of the given kinds), comma-joined."""
    chosen = spans if kinds is None else F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
