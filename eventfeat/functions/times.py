"""Expressions for event age, recency weights and date parts in local time.

Inputs are `timestamp_ntz` or `date` and are never converted to an instant, so results are
independent of the session time zone and daylight saving time.
"""

from __future__ import annotations

from datetime import date

from eventfeat.functions import Sql, literal

# Time-of-day buckets: code used in feature names -> (first hour, last hour), inclusive.
HOUR_BUCKETS = {
    "01": (8, 11),
    "02": (12, 15),
    "03": (16, 19),
    "04": (20, 23),
    "05": (4, 7),
    "06": (0, 3),
}


def in_time_range(timestamp: Sql, start: date, end: date) -> Sql:
    """Check whether `start <= timestamp < end`, with both bounds at midnight."""
    return f"({timestamp} >= {literal(start)} AND {timestamp} < {literal(end)})"


def month_start(timestamp: Sql) -> Sql:
    """Truncate `timestamp` to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def days_until(event_date: Sql, cutoff: date) -> Sql:
    """Return the number of days from a date to the cutoff; negative for dates after it."""
    return f"datediff({literal(cutoff)}, {event_date})"


def age_days(timestamp: Sql, cutoff: date) -> Sql:
    """Count 24-hour periods from a timestamp to midnight on the cutoff date, rounding down.

    For any time after midnight, this is one less than the difference in calendar days.
    """
    event_date = f"date({timestamp})"
    return f"({days_until(event_date, cutoff)} - int({timestamp} > {event_date}))"


def nearest_weeks(days: Sql) -> Sql:
    """Round whole days to the nearest number of weeks: 0-3 days give 0, 4-10 days give 1."""
    return f"int(floor((({days}) + 3) / 7))"


def recency_weight(weeks: Sql) -> Sql:
    """Return the hyperbolic decay weight `1 / (1 + weeks)` for events before the cutoff."""
    return f"try_divide(1, 1 + ({weeks}))"


def hour_bucket_conditions(hour: Sql) -> dict[str, Sql]:
    """Map each `HOUR_BUCKETS` code to a predicate that checks whether `hour` is in the bucket."""
    return {
        code: f"({hour} >= {first_hour} AND {hour} <= {last_hour})"
        for code, (first_hour, last_hour) in HOUR_BUCKETS.items()
    }


def hour_bucket(hour: Sql, prefix: str) -> Sql:
    """Return the bucket label `<prefix>_hour_<code>`, or null if `hour` is null."""
    cases = [
        f"WHEN {condition} THEN {literal(f'{prefix}_hour_{code}')}"
        for code, condition in hour_bucket_conditions(hour).items()
    ]
    return f"CASE {' '.join(cases)} END"
