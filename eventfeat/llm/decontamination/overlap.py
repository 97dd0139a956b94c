"""Detect word n-gram overlap between documents and benchmark items."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, explode

from eventfeat.functions import named, struct
from eventfeat.llm.common import batches
from eventfeat.llm.common.staging import stage
from eventfeat.llm.common.text import DOCUMENT_KEY
from eventfeat.llm.decontamination.wu_manber import WuManber
from eventfeat.operators.reshape import union_all

WINDOW_WORDS = 10

# Maximum benchmark text per broadcast index. An index uses about 20x its text size in memory.
MAX_INDEX_BYTES = 4 << 20

_ITEM_OVERHEAD_BYTES = 16
_HITS_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_HAS_HITS = "size(hits.hit_words) > 0"


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the sorted arrays `hit_words` and `item_ids` for each row.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Each n-gram of `window` words in a benchmark row (`item_id`, `text`) is a pattern; a shorter
    item is a single pattern. `hit_words` holds the zero-based positions of words in any match.

    Null and empty texts have no words in either input. Items with a null ID produce hits but are
    omitted from `item_ids`, which is deduplicated. Each row of `docs` is searched in full and gets
    its own result, including duplicates and rows with a null ID. An empty benchmark has no hits.
    """
    hits_df = _with_benchmark_hits(
        docs.select("doc_id", "text"), benchmark, window, max_index_bytes
    )
    return hits_df.select("document.doc_id", "hits.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop rows in which `find_overlap` finds a match, preserving all columns."""
    hits_df = _with_benchmark_hits(docs, benchmark, window, max_index_bytes)
    return hits_df.filter(f"NOT {_HAS_HITS}").select("document.*")


def _with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> DataFrame:
    """Wrap each row in a `document` struct and add a `hits` column.

    A benchmark that fits in one index needs a single scan and no shuffle. Each additional shard
    needs another scan that stages only its hits, so no task holds two indexes at once.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    spark = docs.sparkSession
    batches.ship_package(spark)
    keyed_df = docs.selectExpr(
        "struct(*) AS document", f"{DOCUMENT_KEY} AS key", "text"
    )
    shards = _parts(benchmark, max_bytes)
    first_shard = next(shards)
    staged_dfs = [
        stage(
            keyed_df.select("key", _build_hits_column(spark, shard, window)).filter(
                _HAS_HITS
            ),
            "benchmark_hits",
        )
        for shard in shards
    ]
    hits_df = keyed_df.select(
        "document", "key", _build_hits_column(spark, first_shard, window)
    )
    if not staged_dfs:
        return hits_df

    fields = ("hit_words", "item_ids")
    agg_exprs = named({name: f"flatten(collect_set(hits.{name}))" for name in fields})
    merged_fields = {
        name: f"sort_array(array_union(hits.{name}, coalesce({name}, array())))"
        for name in fields
    }
    return hits_df.join(
        union_all(staged_dfs).groupBy("key").agg(*agg_exprs), "key", "left"
    ).select("document", *named(hits=struct(n_words="hits.n_words", **merged_fields)))


def _parts(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Split benchmark items into shards of at most `max_bytes`.

    An oversized item gets its own shard. Always yields at least one shard, which may be empty.
    """
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "text", "octet_length(text) AS size"
    )
    shard, shard_bytes = [], 0
    for item in items_df.filter("size > 0").toLocalIterator():
        if shard and shard_bytes + item.size > max_bytes:
            yield shard
            shard, shard_bytes = [], 0
        shard.append(item)
        shard_bytes += item.size + _ITEM_OVERHEAD_BYTES
    yield shard


def _build_hits_column(
    spark: SparkSession, items: Sequence[Row], window: int
) -> Column:
    index = spark.sparkContext.broadcast(_BenchmarkIndex(items, window))
    search_udf = batches.text_udf(lambda texts: index.value.search(texts), _HITS_SCHEMA)
    # Wrap the UDF in a generator so that filters on its result do not re-evaluate it.
    return explode(array(search_udf("text"))).alias("hits")


class _BenchmarkIndex:
    """N-gram index over benchmark items.

    Uses one matcher per pattern length so that short patterns do not slow down the others.
    """

    def __init__(self, items: Sequence[Row], window: int) -> None:
        ids = pa.array([item.item_id for item in items], pa.string())
        self._item_ids = ids.drop_null().unique().sort()
        item_indices = pc.index_in(ids, self._item_ids).fill_null(-1).to_numpy()
        words, offsets = _words(pa.array([item.text for item in items], pa.string()))
        self._vocabulary = words.unique()
        word_ids = self._numbered(words)
        word_counts = np.diff(offsets)

        self._matchers = []
        pattern_lengths = np.minimum(word_counts, window)
        for length in np.unique(pattern_lengths[pattern_lengths > 0]):
            ngram_counts = np.where(
                pattern_lengths == length, word_counts - length + 1, 0
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)
            patterns, pattern_ids = np.unique(
                ngrams[batches.concat_ranges(offsets[:-1], ngram_counts)],
                axis=0,
                return_inverse=True,
            )
            postings = np.repeat(item_indices, ngram_counts)
            pattern_ids, postings = _distinct_pairs(
                pattern_ids[postings >= 0], postings[postings >= 0]
            )
            posting_offsets = np.searchsorted(pattern_ids, np.arange(len(patterns) + 1))
            self._matchers.append((WuManber(patterns), posting_offsets, postings))

    def search(self, texts: pa.Array) -> pa.Array:
        words, offsets = _words(texts)
        word_ids = self._numbered(words)
        is_hit = np.zeros(len(words), bool)
        hit_docs, hit_items = [], []
        for matcher, posting_offsets, postings in self._matchers:
            starts, pattern_ids = matcher.find(word_ids)
            # Texts are searched as one sequence, so discard matches that cross a document boundary.
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + matcher.length <= offsets[doc_indices + 1]
            for i in range(matcher.length):
                is_hit[starts[in_bounds] + i] = True
            doc_indices, pattern_ids = _distinct_pairs(
                doc_indices[in_bounds], pattern_ids[in_bounds]
            )
            posting_counts = (
                posting_offsets[pattern_ids + 1] - posting_offsets[pattern_ids]
            )
            hit_docs.append(np.repeat(doc_indices, posting_counts))
            hit_items.append(
                postings[
                    batches.concat_ranges(posting_offsets[pattern_ids], posting_counts)
                ]
            )
        empty = offsets[:0]
        hit_docs, hit_items = _distinct_pairs(
            np.concatenate([empty, *hit_docs]), np.concatenate([empty, *hit_items])
        )

        hit_indices = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hit_indices, offsets)
        positions = hit_indices - np.repeat(offsets[:-1], np.diff(hit_offsets))
        item_offsets = np.searchsorted(hit_docs, np.arange(len(texts) + 1))
        columns = {
            "n_words": np.diff(offsets),
            "hit_words": batches.list_array(positions.astype(np.int32), hit_offsets),
            "item_ids": batches.list_array(
                self._item_ids.take(hit_items), item_offsets
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def _numbered(self, words: pa.Array) -> np.ndarray:
        """Map words to benchmark vocabulary IDs. Out-of-vocabulary words share one extra ID."""
        return (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )


def _build_normalization_table() -> np.ndarray:
    """Build a byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII to spaces."""
    table = np.full(256, ord(" "), np.uint8)
    for byte in chain((string.ascii_letters + string.digits).encode(), range(128, 256)):
        table[byte] = bytes([byte]).lower()[0]
    return table


_NORMALIZATION_TABLE = _build_normalization_table()


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = batches.string_buffers(texts)
    return batches.split_words(
        batches.string_array(_NORMALIZATION_TABLE[data], offsets)
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort pairs from two parallel arrays of small non-negative integers."""
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
