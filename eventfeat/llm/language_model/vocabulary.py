"""Exact token counts and the bounded symbol alphabet emitted by the HMM's hidden states.

The most frequent tokens each get a dedicated symbol. All other tokens, including out-of-vocabulary
(OOV) ones, are bucketed into shared symbols by prefix and suffix. A token's probability within its
bucket is proportional to its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from eventfeat.functions import literal, named
from eventfeat.llm.common import batches
from eventfeat.llm.common.staging import stage
from eventfeat.llm.language_model.hmm import SYMBOL_TYPE

OWN_SYMBOLS = 4096
SHARED_SYMBOLS = 4093

# Additive smoothing applied to every token count. This is also the weight of an OOV token.
SMOOTHING = 0.1

# Limits on the broadcast table of short, frequent tokens. Other counts are looked up with a join.
MAX_COMMON_TOKENS = 1 << 18
MAX_COMMON_TOKEN_BYTES = 40

_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Token statistics for the training corpus.

    Attributes:
        counts: Every `token` with its `count`. The empty token marks the end of a text.
        total: The total number of token occurrences.
        distinct: The number of distinct tokens.
        common: The most frequent rows of `counts` as an Arrow table, in descending order.
        symbol_weights: The sum of smoothed token counts per symbol, including one OOV token
            for each shared symbol.
    """

    counts: DataFrame
    total: int
    distinct: int
    common: Broadcast
    symbol_weights: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> Vocabulary:
        spark = docs.sparkSession
        batches.ship_package(spark)
        partial_counts = docs.select("text").mapInArrow(
            _count_tokens, "token string, count bigint"
        )
        counts = stage(
            partial_counts.groupBy("token").agg(*named(count="sum(count)")),
            "token_counts",
        )
        total, distinct = counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()

        # Only a bounded number of tokens can exceed this frequency, which keeps the sort small.
        is_frequent = f"count > {total // (64 * MAX_COMMON_TOKENS)}"
        is_short = f"octet_length(token) <= {MAX_COMMON_TOKEN_BYTES}"
        ranked = counts.filter(f"{is_frequent} AND {is_short}").orderBy(
            desc("count"), "token"
        )
        common = ranked.limit(MAX_COMMON_TOKENS).toArrow().combine_chunks()

        top_tokens = pa.array(common["token"][:OWN_SYMBOLS].to_pylist(), pa.string())
        symbol_udf = batches.text_udf(
            lambda tokens: pa.array(
                _tokens_to_symbols(tokens, _lookup_ranks(tokens, top_tokens)),
                pa.int32(),
            ),
            "int",
        )
        weights = np.full(OWN_SYMBOLS + SHARED_SYMBOLS, SMOOTHING)
        weights[: len(top_tokens)] = 0
        symbol_counts = counts.groupBy(symbol_udf("token")).agg(
            F.sum("count"), count("*")
        )
        symbols, occurrences, num_tokens = (
            column.to_numpy() for column in symbol_counts.toArrow().columns
        )
        weights[symbols] += occurrences + SMOOTHING * num_tokens
        return cls(
            counts, total, distinct, spark.sparkContext.broadcast(common), weights
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `symbols` and the columns `weigh` needs, and stage the result."""
        common = self.common
        passthrough_schema = docs.drop("text").schema

        def encode_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Tokens missing from the broadcast table have rank -1, which indexes the appended zero.
            log_weights = np.append(
                np.log10(common.value["count"].to_numpy() + SMOOTHING), 0
            )
            for batch in batches.slice_text_batches(rows, _SLICE_BYTES):
                tokens, offsets = _tokenize(batch["text"])
                ranks = _lookup_ranks(tokens, common.value["token"])
                symbols, rare_idx = _tokens_to_symbols(tokens, ranks), np.flatnonzero(
                    ranks < 0
                )
                columns = {
                    **{name: batch[name] for name in passthrough_schema.names},
                    "symbols": [
                        part.tobytes() for part in np.split(symbols, offsets[1:-1])
                    ],
                    "n_tokens": np.diff(offsets),
                    "common_weight": np.add.reduceat(log_weights[ranks], offsets[:-1]),
                    "rare": batches.list_array(
                        tokens.take(rare_idx), np.searchsorted(rare_idx, offsets)
                    ),
                }
                yield pa.record_batch(columns)

        added_ddl = (
            "symbols binary, n_tokens bigint, common_weight double, rare array<string>"
        )
        encoded = docs.mapInArrow(
            encode_batches,
            ", ".join(filter(None, [passthrough_schema.toDDL(), added_ddl])),
        )
        return stage(
            encoded.selectExpr("*", "monotonically_increasing_id() AS row"), "symbols"
        )

    def weigh(self, encoded: DataFrame) -> DataFrame:
        """For each `row` from `encode`, return the in-vocabulary token count (`n_known`) and the
        sum of log10 smoothed counts over all its tokens (`log_weight`).
        """
        smoothing = literal(SMOOTHING)
        common_weights = encoded.selectExpr(
            "row", "n_tokens - size(rare) AS n_known", "common_weight AS log_weight"
        )
        rare_weights = (
            encoded.selectExpr("row", "explode(rare) AS token")
            .join(self.counts, "token", "left")
            .selectExpr(
                "row",
                "bigint(isnotnull(count)) AS n_known",
                f"log10(coalesce(count, 0) + {smoothing}) AS log_weight",
            )
        )
        aggregations = named(n_known="sum(n_known)", log_weight="sum(log_weight)")
        return (
            common_weights.unionByName(rare_weights).groupBy("row").agg(*aggregations)
        )


def _count_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_text_batches(rows, _SLICE_BYTES):
        tokens, _ = _tokenize(batch["text"])
        yield pa.record_batch(pc.value_counts(tokens).flatten(), ["token", "count"])


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return ASCII-lowercased tokens and per-text offsets. Each text ends with an empty token."""
    words, offsets = batches.split_words(pc.ascii_lower(texts))
    data, byte_offsets = batches.string_buffers(words)
    token_offsets = np.insert(byte_offsets, offsets[1:], byte_offsets[offsets[1:]])
    return batches.string_array(data, token_offsets), offsets + np.arange(len(offsets))


def _lookup_ranks(
    tokens: pa.Array, ranked_tokens: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    return pc.index_in(tokens, ranked_tokens).fill_null(-1).to_numpy()


def _tokens_to_symbols(tokens: pa.Array, ranks: np.ndarray) -> np.ndarray:
    """Map frequent tokens to their rank, and bucket the rest by their first and last two bytes."""
    data, byte_offsets = batches.string_buffers(tokens)
    shared_idx = np.flatnonzero((ranks < 0) | (ranks >= OWN_SYMBOLS))
    starts = byte_offsets[shared_idx]
    stops = byte_offsets[shared_idx + 1]
    affix_keys = np.zeros(len(shared_idx), np.int64)
    for positions in (starts, starts + 1, stops - 2, stops - 1):
        in_bounds = (starts <= positions) & (positions < stops)
        affix_keys <<= 8
        affix_keys[in_bounds] += data[positions[in_bounds]]
    symbols = ranks.astype(SYMBOL_TYPE)
    symbols[shared_idx] = OWN_SYMBOLS + affix_keys % SHARED_SYMBOLS
    return symbols
