"""Find candidate duplicate edges in the de Bruijn graph.

There is an edge for nearly every word in the corpus, so edges are shuffled as packed 32-bit hash
labels. Labels can collide: the result contains every duplicate edge plus a few false positives,
which the caller removes during verification.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from eventfeat.llm.common import batches
from eventfeat.llm.substring_dedup.buckets import Buckets, unpack_column

LABEL_BITS = 32

# Sentinel label for occurrences already known to be duplicates within their own batch.
_SEEN_TWICE = 0
_BASE = 0x9E3779B97F4A7C15

_PLACES = "source array<bigint>, start array<int>"
_RUNS = "source bigint, runs array<struct<start: int, edges: int>>"


def find_repeated_runs(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the maximal `runs` of consecutive candidate duplicate edges for each `source`.

    Each bucket receives the edges of about `bucket_bytes` of text. To avoid skew, an edge is sent
    to its bucket only once per batch; its other occurrences are distributed by source.
    """
    spark = texts.sparkSession
    batches.ship_package(spark)
    corpus_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    parallelism = spark.sparkContext.defaultParallelism
    buckets = Buckets.of(max(parallelism, math.ceil(corpus_bytes / bucket_bytes)))

    # An occurrence's bucket depends on its batch. Sort so that a task retried after executor loss
    # produces the same batches.
    sorted_texts = texts.select("source", "text").sortWithinPartitions("source", "text")
    label_edges = partial(
        _label_edges, window=window, buckets=buckets, label_bits=LABEL_BITS
    )
    edges = sorted_texts.mapInArrow(
        label_edges, buckets.schema(f"{_PLACES}, label array<int>")
    )
    candidates = buckets.group(edges).applyInArrow(
        lambda rows: _keep_repeated(rows, buckets), buckets.schema(_PLACES)
    )
    return buckets.group(candidates).applyInArrow(_merge_into_runs, _RUNS)


def _label_edges(
    rows: Iterator[pa.RecordBatch], window: int, buckets: Buckets, label_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_text_batches(rows):
        words, offsets = batches.split_words(batch["text"])
        edge_counts = np.maximum(np.diff(offsets) - window + 1, 0)
        window_starts = batches.concat_ranges(offsets[:-1], edge_counts)
        hashes = _window_hashes(words, window_starts, window)
        sources = np.repeat(batch["source"].to_numpy(), edge_counts)
        starts = (window_starts - np.repeat(offsets[:-1], edge_counts)).astype(np.int32)

        # Codes are assigned in order, so an edge's first occurrence increases the running maximum.
        codes, _ = pd.factorize(hashes)
        first_idx = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        duplicate_idx = np.flatnonzero(np.bincount(codes)[codes] > 1)
        labels = (hashes[first_idx] & np.uint64((1 << label_bits) - 1)).astype(np.int32)
        output_idx = np.concatenate([first_idx, duplicate_idx])
        yield buckets.pack(
            np.concatenate([hashes[first_idx], _mix_bits(sources[duplicate_idx])]),
            source=sources[output_idx],
            start=starts[output_idx],
            label=np.concatenate(
                [labels, np.full(len(duplicate_idx), _SEEN_TWICE, np.int32)]
            ),
        )


def _keep_repeated(rows: pa.Table, buckets: Buckets) -> pa.Table:
    labels = unpack_column(rows, "label")
    is_repeated = pd.Index(labels).duplicated(keep=False) | (labels == _SEEN_TWICE)
    sources = unpack_column(rows, "source")[is_repeated]
    starts = unpack_column(rows, "start")[is_repeated]
    return pa.table(buckets.pack(_mix_bits(sources), source=sources, start=starts))


def _merge_into_runs(rows: pa.Table) -> pa.Table:
    source_codes, sources = pd.factorize(unpack_column(rows, "source"))
    positions = np.sort(
        source_codes.astype(np.int64) << 32 | unpack_column(rows, "start")
    )
    breaks = np.flatnonzero(np.diff(positions) > 1)
    starts = positions[np.append(0, breaks + 1)]
    ends = positions[np.append(breaks, -1)]
    runs = {
        "start": starts.astype(np.int32),
        "edges": (ends - starts + 1).astype(np.int32),
    }
    offsets = np.searchsorted(starts >> 32, np.arange(len(sources) + 1))
    runs_by_source = batches.list_array(
        pa.record_batch(runs).to_struct_array(), offsets
    )
    return pa.table({"source": sources, "runs": runs_by_source})


def _window_hashes(words: pa.Array, starts: np.ndarray, window: int) -> np.ndarray:
    """Compute a polynomial rolling hash of `window` words at each start, using prefix sums."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64))
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(hashes[encoded.indices.to_numpy()] * powers)
    )
    return _mix_bits(
        (prefix_sums[starts + window] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values.astype(np.uint64) * np.uint64(_BASE)
    return mixed ^ (mixed >> np.uint64(32))
