"""Event cadence expressions, computed from simple aggregates of event ages without sorting."""

from __future__ import annotations

from eventfeat.functions import Sql
from eventfeat.functions.rowwise import total

WEEKS_PER_QUARTER = 13
WORD_BITS = 64


def history_weeks(months: int) -> int:
    """Return the nominal history length in weeks (13 per quarter), independent of the cutoff."""
    return round(months * WEEKS_PER_QUARTER / 3)


def mean_gap(min_age: Sql, max_age: Sql, event_count: Sql, span_weeks: int) -> Sql:
    """Build an expression for the mean gap in weeks between consecutive events.

    The gaps sum to `max_age - min_age`. For a single event, the gap is instead measured from the
    start of a history window of `span_weeks` weeks.
    """
    return f"coalesce(try_divide({max_age} - ({min_age}), {event_count} - 1), {span_weeks} - ({min_age}))"


def count_distinct_small(column: str, max_value: int) -> Sql:
    """Build an exact distinct count aggregate for integers from 0 to `max_value`.

    Each value sets one bit in a fixed-size bitmask. Unlike `count(DISTINCT ...)`, this is partially
    aggregated on the map side alongside other aggregates and needs no extra shuffle.
    """
    bit = f"shiftleft(1L, {column} % {WORD_BITS})"
    words = range(max_value // WORD_BITS + 1)
    masks = [f"if({column} DIV {WORD_BITS} = {word}, {bit}, 0)" for word in words]
    return total(f"bit_count(bit_or({mask}))" for mask in masks)
