"""Per-user and per-value counts from which most profiles are derived."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from eventfeat.functions import named
from eventfeat.functions.money import unmask_or_zero
from eventfeat.functions.times import month_start
from eventfeat.session import checkpoint, run_concurrently
from eventfeat.snapshot import Snapshot
from eventfeat.sources.inputs import InputCatalog
from eventfeat.sources.schemas import CLICKS, LOANS, ORDERS, USERS

# Named expressions to compute frequencies or histograms for, by table.
PROFILED_VALUES = {
    CLICKS: {"pid": "pid", "param": "param"},
    ORDERS: {"cate_id": "cate_id"},
    USERS: {
        "age": "age",
        "sex": "sex",
        "credit_limit": "credit_limit",
        "active_month": "month(active_date)",
    },
    LOANS: {
        "plannum": "plannum",
        "loan_amount": "loan_amount",
        "decoded_amount": unmask_or_zero("loan_amount"),
        "loan_month": "month(loan_time)",
        "loan_hour": "hour(loan_time)",
    },
}


class ProfileCounts:
    """Counts recomputed from the inputs on every use, scanning only the required columns."""

    def __init__(self, inputs: InputCatalog) -> None:
        self.inputs = inputs

    def per_user(self, table: str) -> DataFrame:
        """Return the `row_count` for each `uid` in an event table."""
        return self.inputs.table(table).groupBy("uid").agg(*named(row_count="count(*)"))

    def values(self, table: str, *names: str) -> DataFrame:
        """Return the selected `PROFILED_VALUES` of a table, with `row_count` as the row weight."""
        value_exprs = {name: PROFILED_VALUES[table][name] for name in names}
        return self.inputs.table(table).select(*named(value_exprs, row_count="1L"))

    def loan_months(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Aggregate `loans`, `amount` and `masked_amount` by `uid` and nullable `month_start`."""
        if snapshot is None:
            loans_df = self.inputs.table(LOANS)
        else:
            loans_df = self.inputs.table(LOANS, snapshot).filter(
                snapshot.in_history("loan_time")
            )
        agg_exprs = named(
            loans="count(*)",
            amount=f"sum({unmask_or_zero('loan_amount')})",
            masked_amount="sum(coalesce(loan_amount, 0))",
        )
        return loans_df.groupBy(
            "uid", *named(month_start=month_start("loan_time"))
        ).agg(*agg_exprs)


class CachedProfileCounts(ProfileCounts):
    """Checkpointed counts: clicks and loans are each aggregated once by user and once by value."""

    def __init__(self, inputs: InputCatalog) -> None:
        super().__init__(inputs)
        uncached = ProfileCounts(inputs)
        value_count_dfs = [
            uncached.values(table, *PROFILED_VALUES[table])
            .groupBy(*PROFILED_VALUES[table])
            .agg(*named(row_count="sum(row_count)"))
            for table in (CLICKS, LOANS)
        ]
        count_dfs = [
            uncached.per_user(CLICKS),
            uncached.loan_months(),
            *value_count_dfs,
        ]
        checkpointed_dfs = run_concurrently(
            inputs.spark, [partial(checkpoint, df) for df in count_dfs]
        )
        self._clickers, self._loan_months, click_values_df, loan_values_df = (
            checkpointed_dfs
        )
        self._values = {CLICKS: click_values_df, LOANS: loan_values_df}

    def per_user(self, table: str) -> DataFrame:
        if table == LOANS:
            return self._loan_months.groupBy("uid").agg(*named(row_count="sum(loans)"))
        return self._clickers if table == CLICKS else super().per_user(table)

    def values(self, table: str, *names: str) -> DataFrame:
        if table in self._values:
            return self._values[table].select(*names, "row_count")
        return super().values(table, *names)

    def loan_months(self, snapshot: Snapshot | None = None) -> DataFrame:
        return self._loan_months.filter(
            "true" if snapshot is None else snapshot.in_history("month_start")
        )
