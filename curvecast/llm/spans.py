"""Places of pattern matches in a text as native column expressions.

A span is a struct of start, rank (its kind's place in the list of kinds), end,
kind and value, so that spans sort by start and then by kind.  Places count code
points from 0; the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE = 500  # spans are gathered in slices of this many, as each addition copies what its slice holds
SPAN = "struct<start: int, rank: int, end: int, kind: string, value: string>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sliced(items: Column) -> Column:
    """An array as an array of slices; none if it is empty."""
    starts = F.filter(F.sequence(F.lit(0), F.size(items), F.lit(SLICE)), lambda i: i < F.size(items))
    return F.transform(starts, lambda i: F.slice(items, i + 1, F.lit(SLICE)))


def matches(text: Column, kind: str, rank: int, pattern: str | Column, keep: Callable[[Column, Column], Column] | None = None,
            group: int = 0) -> Column:
    """All leftmost, non-overlapping matches of a pattern in a text as an array of spans.

    keep(match, group) decides which matches count; the others still take up
    their place, so nothing inside them matches again.
    """
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    inner = F.regexp_extract_all(text, regex, F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), inner.alias("inner"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["found"].alias("value"))
        counts = part["found"].isNotNull() & (keep(part["found"], part["inner"]) if keep else F.lit(True))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(counts, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def follow(state: Column, part: Column) -> Column:
        shift = lambda s: s.withField("start", s["start"] + state["at"]).withField("end", s["end"] + state["at"])
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["lists"], F.array(F.transform(part["spans"], shift))).alias("lists"))

    none = F.array().cast(f"array<{SPAN}>")
    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    each = F.transform(bound(parts, sliced), lambda part: F.aggregate(part, first, add))
    lists = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("lists"))
    spans = F.aggregate(each, lists, follow, lambda state: F.flatten(state["lists"]))
    return F.when(F.rlike(text, regex), spans).otherwise(none)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def blank_out(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with every span replaced by its label; of overlapping spans, the first gives the label."""
    def cut(group: Column, at: Column, piece: Column) -> Column:
        """The piece of text, which starts at the given place, without the group's spans."""
        def add(state: Column, span: Column) -> Column:
            start = span["start"] - at
            kept = F.concat(state["out"], F.substring(piece, state["at"] + 1, start - state["at"]), label(span))
            return F.struct(F.greatest(state["at"], span["end"] - at).alias("at"), F.when(start >= state["at"], kept).otherwise(state["out"]).alias("out"))

        return F.aggregate(group, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add, lambda state: state["out"])

    def follow(state: Column, group: Column) -> Column:
        end = F.greatest(state["at"], F.array_max(F.transform(group, lambda s: s["end"])))
        piece = F.substring(text, state["at"] + 1, end - state["at"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(bound(piece, lambda p: cut(group, state["at"], p)))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(bound(spans, sliced), start, follow, rest)).otherwise(text)
