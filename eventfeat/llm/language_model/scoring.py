"""Train the language model on a corpus and score every document with it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame

from eventfeat.functions import Sql, literal
from eventfeat.llm.common.text import TEXT
from eventfeat.llm.language_model.hmm import HiddenMarkovModel
from eventfeat.llm.language_model.vocabulary import SMOOTHING, Vocabulary

# Hold out about 10% of documents. Hashing the ID gives the same split on any cluster.
DEFAULT_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 10 = 0"


@dataclass(frozen=True)
class HmmSettings:
    """HMM training settings: number of hidden states, Baum-Welch iterations and random seed."""

    states: int = 8
    iterations: int = 6
    seed: int = 0


def score_documents(
    docs_df: DataFrame,
    holdout_condition: Sql = DEFAULT_HOLDOUT_CONDITION,
    settings: HmmSettings = HmmSettings(),
) -> DataFrame:
    """Train on the rows where `holdout_condition` is false or null, then score all rows.

    Tokens are the words, with A-Z lowercased, plus an end-of-sequence (EOS) token. Returns one row
    per input row with `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, and two log10 probabilities of the text: `base_score` under a smoothed unigram
    model, and `score` under the hidden Markov model, marginalized over all state paths.

    Null or empty text yields only the EOS token. Text is never truncated for training or scoring.
    Duplicate rows and rows with no ID are included. With no training rows, all tokens are out of
    vocabulary. Empty input returns no rows. Only `holdout_condition` may read other columns.
    """
    texts_df = docs_df.selectExpr(
        "doc_id", f"coalesce({holdout_condition}, false) AS held_out", f"{TEXT} AS text"
    )
    vocabulary = Vocabulary.of(texts_df.filter("NOT held_out"))
    encoded_df = vocabulary.encode(texts_df)

    weights = vocabulary.symbol_weights
    model = HiddenMarkovModel.first_guess(weights, settings.states, settings.seed)
    for _ in range(settings.iterations):
        model = model.reestimated(encoded_df.filter("NOT held_out"))
    # p(token | state) = p(symbol | state) * token weight / symbol weight. The token weight is the
    # same on every path, so it is factored out here and added back in log space below.
    scaled_model = replace(model, emissions=model.emissions / weights[:, None])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_likelihoods = pa.array(scaled_model.log10_likelihoods(batch["symbols"]))
            yield batch.drop_columns("symbols").append_column(
                "log_paths", log_likelihoods
            )

    sequences_df = encoded_df.select("row", "doc_id", "held_out", "n_tokens", "symbols")
    schema = f"{sequences_df.drop('symbols').schema.toDDL()}, log_paths double"
    total_weight = vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)
    return (
        sequences_df.mapInArrow(score_batches, schema)
        .join(vocabulary.weigh(encoded_df), "row")
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            f"{vocabulary.total}L AS train_tokens",
            f"log_weight - n_tokens * {literal(math.log10(total_weight))} AS base_score",
            "log_weight + log_paths AS score",
        )
    )
