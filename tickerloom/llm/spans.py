"""Regular expression matches with their positions, in built-in functions only.

A span has a `kind`, a `start` and an exclusive `end`, counted in code points from 0.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    isnotnull,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)


class Detector(NamedTuple):
    """A kind of span: the leftmost non-overlapping matches of `pattern` that pass `accepts`.

    Every match holds one of the `clues`, so a text without any is spared the regular expression.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull
    clues: Sequence[str] = ("",)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of the value, which is computed once however often lambdas in `body` use it."""
    return transform(array(value), lambda held: body(held))[0]


def running_sums(numbers: Column) -> Column:
    """The running sums of an array, by doubling, so that long arrays cost n log n."""

    def add_lagged(sums: Column, level: Column) -> Column:
        lag = call_function("shiftleft", lit(1), level)
        return transform(
            sums, lambda own, at: own + coalesce(get(sums, at - lag), lit(0))
        )

    def scan(held: Column) -> Column:
        levels = sequence(lit(0), log2(size(held) + 1).cast("int"))
        return aggregate(levels, held, add_lagged)

    return bind_once(numbers, scan)


def find_matches(text: Column, detector: Detector) -> Column:
    """Each match's `value`, `start` and `end`, and the unmatched text `before` and `after` it.

    The pattern must not match the empty string. A text without matches is searched only once.
    """

    def located(values: Column, gaps: Column) -> Column:
        steps = transform(values, lambda value, at: length(gaps[at]) + length(value))
        return transform(
            running_sums(steps),
            lambda end, at: struct(
                values[at].alias("value"),
                (end - length(values[at])).alias("start"),
                end.alias("end"),
                gaps[at].alias("before"),
                gaps[at + 1].alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        found = bind_once(
            split(text, detector.pattern), lambda gaps: located(values, gaps)
        )
        return when(size(values) > 0, found).otherwise(array())

    may_match = reduce(or_, map(text.contains, detector.clues))
    values = regexp_extract_all(text, lit(detector.pattern), 0)
    return bind_once(when(may_match, values), with_gaps)


def span(kind: Column, start: Column, end: Column) -> Column:
    """One span."""
    return struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """The spans of all detectors, each searching on its own. A failing match is not retried."""

    def spans_of(detector: Detector) -> Column:
        passed = F.filter(
            find_matches(text, detector), lambda hit: detector.accepts(hit.value)
        )
        return transform(
            passed, lambda hit: span(lit(detector.kind), hit.start, hit.end)
        )

    return concat(*map(spans_of, detectors))


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans by start, then by kind as listed."""

    def sortable(item: Column) -> Column:
        place = array_position(lit(list(kinds)), item.kind)
        return struct(
            item.start.alias("start"), place.alias("place"), item.alias("item")
        )

    return sort_array(transform(spans, sortable))["item"]


def filter_by_kind(spans: Column | str, *kinds: str) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda item: item.kind.isin(*kinds))


def listed(spans: Column | str) -> Column:
    """The spans as `kind:start:end`, joined by commas."""
    labels = transform(
        spans, lambda item: concat_ws(":", item.kind, item.start, item.end)
    )
    return array_join(labels, ",")
