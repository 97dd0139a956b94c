"""Feature tables and matrices, materialised per stage and reused until invalidated."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from eventfeat.features.clicks import click_features
from eventfeat.features.loans import (
    loan_band_features,
    loan_features,
    loan_totals,
    logged_labels,
)
from eventfeat.features.orders import order_features
from eventfeat.features.users import labels, user_features
from eventfeat.features.vocabulary import Vocabulary, collect_vocabulary, fit_vocabulary
from eventfeat.operators.reshape import join_features, union_labelled
from eventfeat.session import run_concurrently
from eventfeat.snapshot import Snapshot
from eventfeat.sources.commits import PendingCommit
from eventfeat.sources.folders import resolve_work_dir
from eventfeat.sources.inputs import InputCatalog
from eventfeat.sources.schemas import CLICKS, FEEDS, LOAN_SUMS, LOANS, ORDERS, USERS
from eventfeat.sources.store import StoredResult, ResultStore

# Tables joined into a matrix, in column order. The first is the spine and contains every user.
FEATURE_STAGES = (
    "user_features",
    "loan_features",
    "order_features",
    "click_features",
    "loan_band_features",
)


class FeatureTables:
    """Builds feature tables from `inputs` and writes them to `store`.

    Each table is a separate stage, keyed by its snapshot and the versions of only the inputs it
    reads. An interrupted build therefore resumes where it stopped, and new loans do not trigger
    a rescan of the much larger click log.
    """

    def __init__(self, inputs: InputCatalog, store: ResultStore) -> None:
        self.inputs = inputs
        self.store = store

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, work_dir: str | None
    ) -> FeatureTables:
        return cls(
            InputCatalog(spark, data_dir),
            ResultStore(resolve_work_dir(spark, work_dir)),
        )

    def users(self, snapshot: Snapshot) -> StoredResult:
        return self._stage("user_features", user_features, [USERS], snapshot)

    def loans(self, snapshot: Snapshot) -> StoredResult:
        return self._stage("loan_features", loan_features, [LOANS, USERS], snapshot)

    def loan_totals(self, snapshot: Snapshot) -> StoredResult:
        return self._stage("loan_totals", loan_totals, [LOANS], snapshot)

    def loan_bands(self, snapshot: Snapshot) -> StoredResult:
        return self._stage("loan_band_features", loan_band_features, [LOANS], snapshot)

    def orders(self, snapshot: Snapshot) -> StoredResult:
        return self._stage("order_features", order_features, [ORDERS], snapshot)

    def clicks(
        self, snapshot: Snapshot, vocabulary: Vocabulary | None = None
    ) -> StoredResult:
        """Return click features for `vocabulary`, which defaults to the snapshot's own."""
        vocabulary = vocabulary or self.vocabulary(snapshot)
        return self._stage(
            "click_features", click_features, [CLICKS], snapshot, vocabulary=vocabulary
        )

    def vocabulary(
        self, snapshot: Snapshot, codes: DataFrame | None = None
    ) -> Vocabulary:
        """Return the stored vocabulary for the snapshot's history window, fitting it if needed.

        Pass the window's precomputed distinct `codes` to avoid scanning the clicks.
        """

        def write_vocabulary(commit: PendingCommit) -> None:
            if codes is None:
                commit.facts["codes"] = fit_vocabulary(
                    self.inputs.table(CLICKS, snapshot), snapshot
                )
            else:
                commit.facts["codes"] = collect_vocabulary(codes)

        definition = self._definition([CLICKS], snapshot)
        return self.store.fetch("click_vocabulary", definition, write_vocabulary).facts[
            "codes"
        ]

    def labels(self) -> StoredResult:
        """Return the label table built from the reported monthly totals."""
        definition = {"inputs": self.inputs.versions(LOAN_SUMS)}
        read_totals = partial(self.inputs.table, LOAN_SUMS)
        return self.store.table(
            "label_table", definition, lambda: labels(read_totals())
        )

    def logged_labels(self, snapshot: Snapshot) -> StoredResult:
        """Return a label table built from the loan log, for a month with no reported totals."""
        return self._stage(
            "logged_labels", logged_labels, [LOANS], snapshot.label_month
        )

    def require_label_month(self, snapshot: Snapshot) -> None:
        """Raise `ValueError` unless the reported totals are for the month starting at the cutoff.

        A later cutoff would leak the label into the features, and an earlier one would pair the
        features with the wrong month's label.
        """
        month = snapshot.cutoff.month
        mismatched_row = (
            self.inputs.table(LOAN_SUMS).filter(f"loan_month != {month}").first()
        )
        if mismatched_row is not None:
            raise ValueError(
                f"the cutoff {snapshot.cutoff} needs the totals of month {month} as its label,"
                f" but {LOAN_SUMS} reports month {mismatched_row.loan_month}"
            )

    def training_stages(
        self, snapshot: Snapshot, together: bool = True, logged_label: bool = False
    ) -> dict[str, StoredResult]:
        """Return the results of all stages up to and including `training_matrix`, keyed by name.

        The matrix has one row per user. Features are null if the user has no events in their
        source log, and the label is null if the user is missing from the label table. Stages run
        concurrently unless `together` is False.
        """
        # Pin input versions up front so that all stages read the same versions.
        self.inputs.versions(*FEEDS)
        if not logged_label:
            self.require_label_month(snapshot)
        build_labels = (
            partial(self.logged_labels, snapshot) if logged_label else self.labels
        )
        builders = {
            **self._feature_builders(snapshot, None),
            "label_table": build_labels,
        }
        stages = self._run(builders, together)
        tables = [stages[name] for name in (*FEATURE_STAGES, "label_table")]
        return {**stages, "training_matrix": self._matrix("training_matrix", tables)}

    def training_matrix(self, snapshot: Snapshot) -> StoredResult:
        return self.training_stages(snapshot)["training_matrix"]

    def feature_matrix(
        self, snapshot: Snapshot, vocabulary: Vocabulary
    ) -> StoredResult:
        """Return the unlabelled feature matrix. For scoring, pass the training vocabulary."""
        self.inputs.versions(USERS, LOANS, CLICKS, ORDERS)
        stages = self._run(self._feature_builders(snapshot, vocabulary), together=True)
        return self._matrix("feature_matrix", [stages[name] for name in FEATURE_STAGES])

    def _definition(self, sources: Sequence[str], snapshot: Snapshot) -> dict[str, Any]:
        """Build a result's cache key from its input versions and snapshot."""
        return {"inputs": self.inputs.versions(*sources), **asdict(snapshot)}

    def _stage(
        self,
        name: str,
        build: Callable[..., DataFrame],
        sources: Sequence[str],
        snapshot: Snapshot,
        **settings: Any,
    ) -> StoredResult:
        def build_from_sources() -> DataFrame:
            tables = [self.inputs.table(source, snapshot) for source in sources]
            return build(*tables, snapshot, **settings)

        definition = {**self._definition(sources, snapshot), **settings}
        return self.store.table(name, definition, build_from_sources)

    def _feature_builders(
        self, snapshot: Snapshot, vocabulary: Vocabulary | None
    ) -> dict[str, Callable[[], StoredResult]]:
        return {
            "user_features": partial(self.users, snapshot),
            "loan_features": partial(self.loans, snapshot),
            "loan_band_features": partial(self.loan_bands, snapshot),
            "order_features": partial(self.orders, snapshot),
            "click_features": partial(self.clicks, snapshot, vocabulary),
        }

    def _run(
        self, builders: dict[str, Callable[[], StoredResult]], together: bool
    ) -> dict[str, StoredResult]:
        if together:
            return dict(
                zip(builders, run_concurrently(self.inputs.spark, builders.values()))
            )
        return {name: build() for name, build in builders.items()}

    def _matrix(self, name: str, tables: Sequence[StoredResult]) -> StoredResult:
        spine, *join_tables = tables
        return self.store.table(
            name,
            {"parts": [table.version for table in tables]},
            lambda: join_features(
                spine.read(), [table.read() for table in join_tables], "uid"
            ),
        )


def build_stage_report(stages: dict[str, StoredResult]) -> DataFrame:
    """Report each stage's row count and whether its stored result was reused."""
    reports = {
        name: result.read().selectExpr(
            f"{result.reused} AS reused", "count(*) AS row_count"
        )
        for name, result in stages.items()
    }
    return union_labelled(reports, "stage")
