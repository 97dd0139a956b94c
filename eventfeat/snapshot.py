"""The point in time at which features are computed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from eventfeat.functions import Sql
from eventfeat.functions.times import in_time_range


def add_months(month: date, offset: int) -> date:
    """Return the first day of the month `offset` months after `month`."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


@dataclass(frozen=True)
class Snapshot:
    """A cutoff at the start of a month, preceded by a history window of whole months.

    Features use only the history window; the label comes from the month starting at the cutoff.
    Training and scoring run the same code on snapshots one month apart.
    """

    cutoff: date
    months: int = 3

    def __post_init__(self) -> None:
        if self.cutoff.day != 1:
            raise ValueError(
                f"the cutoff must be the first day of a month, not {self.cutoff}"
            )
        if self.months < 1:
            raise ValueError(
                f"the history must span at least one month, not {self.months}"
            )

    @property
    def start(self) -> date:
        """The first day of the history window."""
        return add_months(self.cutoff, -self.months)

    def shifted(self, months: int) -> Snapshot:
        """Return a snapshot with the same window length and a cutoff `months` months later."""
        return Snapshot(add_months(self.cutoff, months), self.months)

    @property
    def label_month(self) -> Snapshot:
        """A snapshot covering only the label month, which starts at this snapshot's cutoff."""
        return Snapshot(add_months(self.cutoff, 1), months=1)

    @property
    def with_label_month(self) -> Snapshot:
        """A snapshot covering this history window plus the label month."""
        return Snapshot(add_months(self.cutoff, 1), self.months + 1)

    def in_history(self, time_expr: Sql) -> Sql:
        """Return a SQL predicate testing whether `time_expr` is in the history window."""
        return in_time_range(time_expr, self.start, self.cutoff)

    def in_each_month(self, time_expr: Sql) -> dict[str, Sql]:
        """Map each of `month_names` to a predicate testing whether `time_expr` is in that month."""
        return {
            name: in_time_range(
                time_expr,
                add_months(self.start, index),
                add_months(self.start, index + 1),
            )
            for index, name in enumerate(self.month_names)
        }

    @property
    def month_names(self) -> list[str]:
        """`m1`, `m2`, ..., oldest first. Relative names give all snapshots the same columns."""
        return [f"m{number}" for number in range(1, self.months + 1)]


DEFAULT_SNAPSHOT = Snapshot(date(2016, 11, 1))
