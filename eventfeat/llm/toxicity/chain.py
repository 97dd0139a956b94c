"""A classifier chain over any number of categories.

Each link is a logistic regression on a text's terms and the probabilities from earlier links.
Training uses out-of-fold predictions for those probabilities, so a link weights its predecessors
according to their performance on unseen text. The same predictions are used to tune each
category's threshold. See Read, Pfahringer, Holmes and Frank, "Classifier Chains for Multi-label
Classification" (2011).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from eventfeat.functions import Sql, array, literal, named, struct
from eventfeat.llm.common.batches import ship_package
from eventfeat.llm.common.staging import broadcast_if_small, stage
from eventfeat.llm.common.text import TEXT, expand_struct
from eventfeat.llm.toxicity.logistic import fit_logistic
from eventfeat.llm.toxicity.terms import (
    find_term_indices,
    filter_to_vocabulary,
    sum_term_weights,
    select_discriminative_terms,
    extract_terms,
)

# Candidate decision thresholds. Ties go to the one closest to 0.5.
THRESHOLDS = [step / 20 for step in range(1, 20)]

# Sentinel held-out fold for the model trained on all folds.
_NO_FOLD = -1
# Log odds that round to a probability of exactly 1.
_SATURATED_LOGIT = 1000.0


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. They bound each link's training matrix, which must fit in one task.

    Attributes:
        max_labelled_rows: Maximum number of labelled rows to train on, sampled by id hash.
        max_terms: Maximum number of terms per link, selected from that link's training rows.
        folds: Number of cross-validation folds for the out-of-fold predictions.
        penalty: L2 regularisation strength, relative to the summed log loss.
    """

    max_labelled_rows: int = 20_000
    max_terms: int = 4096
    folds: int = 3
    penalty: float = 0.1


@dataclass(frozen=True)
class ChainLink:
    """One category's model. `weights` cover the intercept, log text length and earlier links."""

    weights: Sequence[float]
    terms: Sequence[str] = ()
    term_weights: Sequence[float] = ()
    threshold: float = 0.5

    def probability(self) -> Sql:
        weighted_features = zip(
            self.weights, _non_term_features(position=len(self.weights) - 2)
        )
        dense_score = " + ".join(
            f"{literal(weight)} * {name}" for weight, name in weighted_features
        )
        term_score = sum_term_weights("terms", dict(zip(self.terms, self.term_weights)))
        return f"1 / (1 + exp(-({term_score} + {dense_score})))"


@dataclass(frozen=True)
class ClassifierChain:
    categories: Sequence[str]
    links: Sequence[ChainLink]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, plus a flag and `<category>_probability` per category.

        A flag is true only strictly above the link's threshold. Null text is treated as empty, and
        long texts are not truncated. Duplicate rows and rows with a null id are scored normally.
        Other columns are not read. Empty input gives empty output. Runs as one Spark SQL scan.
        """
        known_terms = filter_to_vocabulary(
            "terms", (term for link in self.links for term in link.terms)
        )
        df = _with_terms(docs, "doc_id").withColumn("terms", expr(known_terms))
        output_cols = {}
        for position, (category, link) in enumerate(zip(self.categories, self.links)):
            # Wrap the probability in a generator so that a filter on it does not recompute it.
            probability = expand_struct(
                struct({_probability(position): link.probability()})
            )
            df = df.selectExpr("*", probability)
            output_cols[category] = (
                f"{_probability(position)} > {literal(link.threshold)}"
            )
            output_cols[f"{category}_probability"] = _probability(position)
        return df.select("doc_id", *named(output_cols))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a chain over `categories`, in order: 0/1 or boolean `labels` columns keyed by `doc_id`.

    Identical texts are deduplicated into one example, which is positive if any of its labels is.
    A null label excludes the example from that category only. A category with no examples has
    probability 0, and one with a single class always predicts that class.
    """
    if settings.folds < 2:
        raise ValueError(
            f"out-of-fold predictions need two or more folds, not {settings.folds}"
        )
    ship_package(docs.sparkSession)
    targets = {
        _label_column(position): f"int(boolean(`{name}`))"
        for position, name in enumerate(categories)
    }
    held_out_folds = range(_NO_FOLD, settings.folds)
    examples = stage(
        _build_training_examples(docs, labels, targets, settings), "examples"
    )
    selected_terms = select_discriminative_terms(
        examples, list(targets), held_out_folds, settings.max_terms
    )
    known_terms = filter_to_vocabulary(
        "terms", (term for terms in selected_terms.values() for term in terms)
    )
    examples = stage(examples.withColumn("terms", expr(known_terms)), "examples")

    links = []
    for position, label in enumerate(targets):
        vocabularies = {fold: selected_terms[label, fold] for fold in held_out_folds}
        models = _fit_links(examples, position, vocabularies, settings.penalty)
        fold_cases = [
            f"WHEN {fold} THEN {models[fold].probability()}"
            for fold in range(settings.folds)
        ]
        oof_probability = expr(f"CASE fold {' '.join(fold_cases)} END")
        examples = stage(
            examples.withColumn(_probability(position), oof_probability), "examples"
        )
        links.append(
            replace(
                models[_NO_FOLD], threshold=_find_best_threshold(examples, position)
            )
        )
    return ClassifierChain(tuple(categories), links)


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, Sql],
    settings: ChainSettings,
) -> DataFrame:
    valid_labels = labels.select("doc_id", *named(targets)).dropna(subset="doc_id")
    valid_labels = valid_labels.dropna(how="all", subset=list(targets))
    sample = valid_labels.orderBy(xxhash64("doc_id"), *targets).limit(
        settings.max_labelled_rows
    )
    deduplicated = (
        docs.selectExpr("doc_id", f"{TEXT} AS text")
        .join(broadcast_if_small(stage(sample, "labels")), "doc_id")
        .groupBy("text")
        .agg(*named({name: f"max({name})" for name in targets}))
    )
    return _with_terms(
        deduplicated, *targets, f"int(pmod(xxhash64(text), {settings.folds})) AS fold"
    )


def _with_terms(docs: DataFrame, *passthrough_cols: Sql) -> DataFrame:
    # Long texts match more terms by chance. Scaling by 1000 keeps this nearly flat for short ones.
    log_length = f"ln(1 + length({TEXT}) / 1000) AS log_length"
    return docs.selectExpr(
        *passthrough_cols, f"{extract_terms(TEXT)} AS terms", log_length
    )


def _fit_links(
    examples: DataFrame,
    position: int,
    vocabularies: Mapping[int, Sequence[str]],
    penalty: float,
) -> dict[int, ChainLink]:
    """Fit the link at `position` once per held-out fold, each in its own task."""
    dense_features = _non_term_features(position)

    def fit_fold(table: pa.Table) -> pa.Table:
        fold = table["left_out"][0].as_py()
        labels = table["label"].to_numpy()
        if labels.min() == labels.max():
            weights = np.array([_SATURATED_LOGIT if labels[0] else -_SATURATED_LOGIT])
        else:
            dense_values = table["others"].combine_chunks().flatten().to_numpy()
            dense_rows, dense_cols = np.divmod(
                np.arange(len(dense_values)), len(dense_features)
            )
            term_rows, term_cols = find_term_indices(
                table["terms"].combine_chunks(), vocabularies[fold]
            )
            weights = fit_logistic(
                np.concatenate([dense_rows, term_rows]),
                np.concatenate([dense_cols, term_cols + len(dense_features)]),
                np.concatenate([dense_values, np.ones(len(term_cols))]),
                labels,
                penalty,
            )
        return pa.table({"left_out": [fold], "weights": [weights]})

    other_folds = f"array_remove({array(map(literal, vocabularies))}, fold)"
    columns = named(
        label=_label_column(position),
        others=array(dense_features),
        left_out=f"explode({other_folds})",
    )
    training = examples.select("terms", *columns).dropna(subset="label")
    fold_weights = training.groupBy("left_out").applyInArrow(
        fit_fold, "left_out long, weights array<double>"
    )
    links = dict.fromkeys(vocabularies, ChainLink([-_SATURATED_LOGIT]))
    for fold, weights in fold_weights.collect():
        term_weights = weights[len(dense_features) :]
        terms = vocabularies[fold][: len(term_weights)]
        links[fold] = ChainLink(weights[: len(dense_features)], terms, term_weights)
    return links


def _find_best_threshold(examples: DataFrame, position: int) -> float:
    """Return the threshold that maximises the F1 score of the out-of-fold predictions."""

    def f1_score(threshold: float) -> Sql:
        is_flagged = f"{_probability(position)} > {threshold}"
        is_positive = f"{_label_column(position)} = 1"
        true_positives = f"count_if({is_flagged} AND {is_positive})"
        return f"2 * {true_positives} / greatest(count_if({is_flagged}) + count_if({is_positive}), 1)"

    labelled = examples.dropna(subset=_label_column(position))
    scores = dict(
        zip(THRESHOLDS, labelled.selectExpr(*map(f1_score, THRESHOLDS)).first())
    )
    return max(
        THRESHOLDS, key=lambda threshold: (scores[threshold], -abs(threshold - 0.5))
    )


def _non_term_features(position: int) -> list[Sql]:
    """Return a link's dense features: intercept, log length and earlier links' probabilities."""
    return ["1D", "log_length", *map(_probability, range(position))]


def _label_column(position: int) -> str:
    return f"label_{position}"


def _probability(position: int) -> str:
    return f"probability_{position}"
