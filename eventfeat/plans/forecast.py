"""Jobs that train, evaluate and apply the borrowing model.

The jobs share saved matrices and models: the first to run fits the models and the rest reuse them.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from eventfeat.features.tables import FEATURE_STAGES, FeatureTables
from eventfeat.functions import named
from eventfeat.model import dataset
from eventfeat.model.ensemble import error_reduction_shares, fits_at_once
from eventfeat.model.forecaster import (
    CURVES,
    HELD_OUT,
    PREDICTION_FILES,
    Forecaster,
    score,
)
from eventfeat.model.metrics import fold_errors
from eventfeat.model.settings import ModelSettings
from eventfeat.operators.correlation import pairwise_correlations
from eventfeat.operators.reshape import create_literal_table, union_labelled
from eventfeat.session import checkpoint, run_concurrently
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot
from eventfeat.sources.commits import Commit, PendingCommit
from eventfeat.sources.folders import Location
from eventfeat.sources.inputs import read_table
from eventfeat.sources.predictions import read_predictions
from eventfeat.sources.schemas import USERS

log = logging.getLogger(__name__)

# Feature tables included in each ablation variant.
FEATURE_SETS = {
    "user_loan": ("user_features", "loan_features", "loan_band_features"),
    "all": FEATURE_STAGES,
}


def model_input(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Save a null-free numeric feature array and a label per user, with the feature names."""
    tables = FeatureTables.open(spark, data_dir, work_dir)
    matrix = tables.training_matrix(snapshot)

    def write(commit: PendingCommit) -> None:
        df = matrix.read()
        layout = dataset.FeatureLayout.of(df.columns, tables.vocabulary(snapshot))
        commit.facts["feature_names"] = layout.names
        commit.write(dataset.model_input(df, layout))

    return tables.store.fetch("model_input", {"matrix": matrix.version}, write).read()


def feature_correlations(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Compute pairwise feature and label correlations to detect redundancy and target leakage.

    The correlation is null when either column is constant across users.
    """
    examples = model_input(spark, data_dir, snapshot, work_dir)
    names = [*examples.schema["features"].metadata["names"], "label"]
    return pairwise_correlations(examples, "array_append(features, label)", names)


def assign_folds(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Assign each user a pseudorandom cross-validation fold that is reproducible on any cluster."""
    fold = dataset.fold_of("uid", settings.folds, settings.seed)
    return read_table(spark, data_dir, USERS).select("uid", fold.alias("fold"))


def train_until_early_stop(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit and save the fold models; report effective settings and early stopping results per fold."""
    models = _create_forecaster(spark, data_dir, snapshot, work_dir, settings).models()
    effective_settings = models.facts["settings"]
    agg_exprs = named(
        users=f"{models.facts['users']}L",
        round_limit=str(effective_settings["max_rounds"]),
        min_leaf_rows=str(effective_settings["min_leaf_rows"]),
        best_round="max_by(boost_round, is_best)",
        last_round="max(boost_round)",
        best_rmse="min(held_out_rmse)",
        last_rmse="max_by(held_out_rmse, boost_round)",
    )
    return models.read(CURVES).groupBy("fold").agg(*agg_exprs)


def held_out_predictions(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return each user's label and out-of-fold prediction."""
    return (
        _create_forecaster(spark, data_dir, snapshot, work_dir, settings)
        .models()
        .read(HELD_OUT)
    )


def cv_rmse(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return each fold's held-out RMSE and constant-baseline RMSE, and the mean across folds.

    The held-out fold is also used to select the number of trees, so its RMSE is slightly optimistic.
    """
    models = _create_forecaster(spark, data_dir, snapshot, work_dir, settings).models()
    best_rounds = (
        models.read(CURVES)
        .filter("is_best")
        .withColumnRenamed("boost_round", "best_round")
    )
    fold_metrics = fold_errors(models.read(HELD_OUT)).join(best_rounds, "fold")
    return fold_metrics.select(
        "fold",
        "users",
        "held_out_users",
        "best_round",
        "rmse",
        "baseline_rmse",
        "mean_rmse",
    )


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return each fold's held-out RMSE after every boosting round until training stopped."""
    return (
        _create_forecaster(spark, data_dir, snapshot, work_dir, settings)
        .models()
        .read(CURVES)
    )


def feature_group_ablation(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compare RMSE with and without click and order features, using the same folds and settings."""
    forecaster = _create_forecaster(spark, data_dir, snapshot, work_dir, settings)

    def evaluate(layout: dataset.FeatureLayout) -> DataFrame:
        held_out = forecaster.models(layout).read(HELD_OUT)
        feature_count = f"{len(layout.names)} AS feature_count"
        return fold_errors(held_out).selectExpr(
            "fold", feature_count, "rmse", "mean_rmse"
        )

    layouts = [forecaster.layout(stages) for stages in FEATURE_SETS.values()]
    num_users = forecaster.stages["training_matrix"].read().count()
    max_features = max(len(layout.names) for layout in layouts)
    # Train feature sets concurrently only if all their folds fit in cluster memory.
    parallelism = max(
        1,
        fits_at_once(spark, num_users, max_features, settings.folds) // settings.folds,
    )
    results = run_concurrently(
        spark, [partial(evaluate, layout) for layout in layouts], parallelism
    )
    return union_labelled(dict(zip(FEATURE_SETS, results)), "feature_set")


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return each feature's mean share of error reduction and the number of models that use it."""
    models = _create_forecaster(spark, data_dir, snapshot, work_dir, settings).models()
    indexed_names = enumerate(models.facts["feature_names"])
    agg_exprs = named(
        importance=f"coalesce(sum(share), 0) / {settings.folds}",
        models_using="int(count(share))",
    )
    return (
        create_literal_table(spark, "position int, feature string", indexed_names)
        .join(error_reduction_shares(models), "position", "left")
        .groupBy("position", "feature")
        .agg(*agg_exprs)
        .orderBy("position")
        .drop("position")
    )


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
    models_dir: str | None = None,
) -> DataFrame:
    """Return each fold model's prediction per user one month after `snapshot`, and their mean.

    If `models_dir` is set, models are loaded from that earlier run, which may have used other data,
    and no labels are read. Otherwise, the models for `snapshot` are used, fitted first if needed.
    """
    forecaster = _create_forecaster(spark, data_dir, snapshot, work_dir, settings)
    models = (
        Commit(Location(spark, models_dir))
        if models_dir
        else forecaster.ready_to_score()
    )
    return score(forecaster.tables, models, snapshot.shifted(1))


def next_month_forecast(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the pipeline end to end and write each user's masked borrowing forecast for next month."""
    forecast = _create_forecaster(
        spark, data_dir, snapshot, work_dir, settings
    ).forecast()
    predictions_dir = forecast.folder / PREDICTION_FILES
    log.info("prediction files: %s", predictions_dir.path)
    return read_predictions(spark, predictions_dir.pattern)


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Forecast the reported month using only earlier data, and compare against the actuals.

    The models are trained on the previous month's totals from the loan log. The naive forecast
    carries those totals forward. `rmse` and `naive_rmse` are computed over all users.
    """
    tables = FeatureTables.open(spark, data_dir, work_dir)
    tables.require_label_month(snapshot)
    forecaster = Forecaster(tables, snapshot.shifted(-1), settings, logged_label=True)
    predictions = score(tables, forecaster.ready_to_score(), snapshot)
    actuals = tables.labels().read().withColumnRenamed("label", "actual")
    naive_predictions = (
        forecaster.stages["label_table"].read().withColumnRenamed("label", "naive_pred")
    )
    comparison = checkpoint(
        predictions.join(actuals, "uid", "left")
        .join(naive_predictions, "uid", "left")
        .fillna(0, ["actual", "naive_pred"])
        .select("uid", "actual", "naive_pred", "pred")
    )

    def compute_rmse(prediction_col: str) -> Column:
        return comparison.selectExpr(
            f"sqrt(avg(pow({prediction_col} - actual, 2)))"
        ).scalar()

    return comparison.withColumns(
        {"rmse": compute_rmse("pred"), "naive_rmse": compute_rmse("naive_pred")}
    )


def _create_forecaster(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot,
    work_dir: str | None,
    settings: ModelSettings,
) -> Forecaster:
    return Forecaster(FeatureTables.open(spark, data_dir, work_dir), snapshot, settings)
