"""Column helpers for text spans: binding a value once, running totals, regular-expression
matches with their positions, and the text form of span lists. All run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that one step of a running total copies; keeps long arrays near linear time.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _plus(a: Column, b: Column) -> Column:
    return a + b


def larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _running(values: Column, start: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each element, ``start`` and the elements before it put together; copies the array so far."""
    empty = F.array().cast("array<bigint>")
    return F.aggregate(
        values, F.struct(start.alias("total"), empty.alias("before")),
        lambda acc, x: F.struct(add(acc["total"], x).alias("total"),
                                F.concat(acc["before"], F.array(acc["total"])).alias("before")),
        lambda acc: acc["before"])


def running_totals(values: Column, add: Callable[[Column, Column], Column] = _plus) -> Column:
    """For each element of an array<bigint>, the sum of the elements before it, or what ``add`` makes
    of 0 and them.

    Appending to an array copies it, so totals run inside blocks and those of whole blocks are put
    in front. An empty array gives an empty array.
    """
    zero = F.lit(0).cast("bigint")

    def blocked(v: Column) -> Column:
        starts = F.when(F.size(v) > 0, F.sequence(
            F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int"))).otherwise(
            F.array().cast("array<int>"))
        blocks = F.transform(starts, lambda b: F.slice(v, b * BLOCK + 1, F.lit(BLOCK)))
        return let(blocks, lambda bs: let(
            _running(F.transform(bs, lambda b: F.aggregate(b, zero, add)), zero, add),
            lambda offsets: F.flatten(F.transform(bs, lambda b, i: _running(b, offsets[i], add)))))

    return let(values, blocked)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a pattern that never matches the empty string.

    Returns array<struct<start, end, match, before, after>>: code-point positions (end
    exclusive), the matched text, and the text up to the neighbouring matches.
    """
    def located(gaps: Column, found: Column) -> Column:
        sizes = F.transform(found, lambda m, i: (F.length(gaps[i]) + F.length(m)).cast("bigint"))
        return let(running_totals(sizes), lambda totals: F.transform(found, lambda m, i: F.struct(
            (totals[i] + F.length(gaps[i])).alias("start"),
            (totals[i] + F.length(gaps[i]) + F.length(m)).alias("end"),
            m.alias("match"), gaps[i].alias("before"), gaps[i + 1].alias("after"))))

    none = F.array().cast("array<struct<start:bigint,end:bigint,match:string,before:string,"
                          "after:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), let(F.split(text, pattern, -1), lambda gaps: let(
        found, lambda ms: located(gaps, ms)))).otherwise(none)


def apart(spans: Column, others: Column) -> Column:
    """The spans, by their end, that share no character with any span of ``others``.

    Both are sorted into one list, in which a span follows all others that start before its end. It
    is apart if none of those ends behind its start. So the work grows with the number of spans.
    """
    none = F.lit(0).cast("bigint")
    events = F.array_sort(F.concat(
        F.transform(spans, lambda s: F.struct(s["end"].alias("at"), F.lit(0).alias("other"),
                                              none.alias("reach"), s.alias("span"))),
        F.transform(others, lambda o: F.struct(o["start"].alias("at"), F.lit(1).alias("other"),
                                               o["end"].alias("reach"), spans[0].alias("span")))))

    def judged(es: Column, reached: Column) -> Column:
        marked = F.transform(es, lambda e, i: F.struct(
            ((e["other"] == 0) & (reached[i] <= e["span"]["start"])).alias("free"), e["span"].alias("span")))
        return F.transform(F.filter(marked, lambda m: m["free"]), lambda m: m["span"])

    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(let(
        events, lambda es: let(running_totals(F.transform(es, lambda e: e["reach"]), larger),
                               lambda reached: judged(es, reached))))


def span_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span by start, then kind in the given order, comma-joined."""
    rank = F.array(*[F.lit(k) for k in kinds])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"], F.array_position(rank, s["kind"]), s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
