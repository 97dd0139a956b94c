"""Select the first or last event per key, taking all values from the same row.

Both operators use aggregates rather than window functions, so each task shuffles one candidate
per key regardless of how many events the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventfeat.functions import named
from eventfeat.functions.rowwise import nulls_last_key


def first_event(events: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the `order_by` columns of each key's first row in that order. Nulls sort last."""
    earliest = events.groupBy(key).agg(*named(event=f"min({nulls_last_key(order_by)})"))
    return earliest.selectExpr(key, *[f"event.{name}" for name in order_by])


def last_event(events: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the `order_by` columns of each key's last row in that order. Nulls sort first."""
    latest = events.groupBy(key).agg(
        *named(event=f"max(struct({', '.join(order_by)}))")
    )
    return latest.selectExpr(key, "event.*")
