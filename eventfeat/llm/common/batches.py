"""Utilities for processing Arrow text batches on executors, a few megabytes at a time."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import eventfeat
from eventfeat.sources.folders import resolve_work_dir

# Limit text bytes per slice, since intermediate arrays are tens of times larger than their input.
SLICE_BYTES = 2 << 20


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    archive = resolve_work_dir(spark, None) / "eventfeat-tasks.zip"
    if archive.exists():
        return
    package_dir = Path(eventfeat.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for path in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    archive.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive.uri)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to `limit`. Oversized elements get their own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of bounded `text` size. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies `func` to size-bounded slices, treating nulls as empty."""

    @arrow_udf(return_type)
    def apply_to_texts(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts.fill_null("")})
        return pa.concat_arrays(
            [func(chunk["text"]) for chunk in slice_text_batches([batch])]
        )

    return apply_to_texts


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat word array and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces empty strings.
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    empty_indices = np.flatnonzero(~is_non_empty)
    if len(empty_indices) == 0:
        return words, offsets
    return words.filter(is_non_empty), offsets - np.searchsorted(empty_indices, offsets)


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.string())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a data buffer and offsets; the inverse of `string_buffers`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
