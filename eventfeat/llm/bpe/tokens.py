"""Tokenize and detokenize DataFrames of documents without a shuffle.

`tokenizer_file` is a byte-level BPE tokenizer in the `tokenizers` JSON format and must be readable
on the driver. Results match that library with truncation, padding and special-token insertion off.

Each input row produces one output row, including duplicates and rows with a null ID. Null texts
and lists are treated as empty, texts of any length are processed in full, and other columns are
not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from eventfeat.llm.bpe.codec import Codec
from eventfeat.llm.common.batches import (
    SLICE_BYTES,
    slice_by_size,
    ship_package,
    slice_text_batches,
)
from eventfeat.llm.common.text import TEXT

MAX_TOKENIZER_BYTES = 32 << 20


def encode(
    docs: DataFrame, tokenizer_file: str | Path, decode_again: bool = False
) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `token_ids` and `ids_sha256`.

    `ids_sha256` hashes the IDs as little-endian 32-bit integers. Special-token strings in the text
    are encoded as those tokens. `decode_again` adds a `decoded` column in the same pass, showing
    the text that a model trained on these IDs would generate.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids = codec.value.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": ids,
                "ids_sha256": _hash_token_ids(ids),
            }
            if decode_again:
                columns["decoded"] = codec.value.decode(ids)
            yield pa.record_batch(columns)

    schema = "doc_id bigint, token_ids array<int>, ids_sha256 string"
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    return texts_df.mapInArrow(
        encode_batches, f"{schema}, decoded string" if decode_again else schema
    )


def decode(encoded_df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode `token_ids`, returning `doc_id` and `text`. Null and unknown token IDs are skipped."""
    codec = _broadcast_codec(encoded_df.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_size(token_counts, SLICE_BYTES // 4):
                texts = codec.value.decode(batch["token_ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    token_ids_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "token_ids")
    return token_ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def summarize_round_trip(round_trip_df: DataFrame) -> DataFrame:
    """Summarize `encode(..., decode_again=True)` with token counts and decoded-text hashes."""
    return round_trip_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _broadcast_codec(spark: SparkSession, tokenizer_file: str | Path) -> Broadcast:
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    ship_package(spark)
    return spark.sparkContext.broadcast(Codec(path.read_text(encoding="utf-8")))


def _hash_token_ids(id_lists: pa.Array) -> pa.Array:
    ids = id_lists.values.to_numpy().astype("<u4")
    bounds = pairwise(id_lists.offsets.to_pylist())
    return pa.array(
        [hashlib.sha256(ids[start:stop]).hexdigest() for start, stop in bounds]
    )
