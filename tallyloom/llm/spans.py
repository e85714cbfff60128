"""Spans found in texts: their column type, and compact listings of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points, end exclusive.
SPANS = "array<struct<kind: string, start: int, end: int>>"


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listing(spans: str, kinds: Sequence[str], by_kind: bool = False) -> Column:
    """``kind:start:end`` of the spans of ``kinds``, comma-joined; ordered by
    start and then kind as listed, or by kind first."""
    listed = F.array(*[F.lit(k) for k in kinds])

    def key(span: Column) -> Column:
        place = F.array_position(listed, span["kind"]).cast("int")
        first, second = (place, span["start"]) if by_kind else (span["start"], place)
        return F.struct(first.alias("a"), second.alias("b"), span["end"].alias("end"), span.alias("span"))

    ordered = F.array_sort(F.transform(F.filter(spans, lambda s: s["kind"].isin(*kinds)), key))
    text = F.transform(ordered, lambda k: F.concat_ws(":", k["span"]["kind"], k["span"]["start"], k["span"]["end"]))
    return F.array_join(text, ",")
