"""SimHash fingerprinting and near-duplicate grouping of documents."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from eventfeat.functions import named
from eventfeat.llm.common import batches
from eventfeat.llm.common.staging import broadcast_if_small, per_key, stage
from eventfeat.llm.common.text import DOCUMENT_KEY
from eventfeat.llm.near_dedup.components import connected_components
from eventfeat.llm.near_dedup.links import MAX_TREE_SIZE, link_fingerprints

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_tree_size: int = MAX_TREE_SIZE,
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and near-duplicate `component_id` of each row.

    Text is ASCII-lowercased and every shingle of `shingle_words` words is hashed, including
    repeats; a shorter text is one shingle. Each bit is set by majority vote, with ties giving 0.
    Documents are linked if their Hamming distance is at most `max_distance`, and `component_id`
    is the smallest id in the connected component. `max_tree_size` bounds memory use and does not
    affect the result.

    Null and empty texts have fingerprint 0 and are linked as usual. Long texts are not truncated.
    Every input row produces an output row, including duplicates and rows with null ids. A group
    with only null ids has a null `component_id`. Empty input returns no rows, and other columns
    are not read.
    """
    grouped = _with_group_representative(
        docs, shingle_words, max_distance, max_tree_size
    )
    return grouped.selectExpr("doc_id", "fingerprint", "first.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_tree_size: int = MAX_TREE_SIZE,
) -> DataFrame:
    """Keep one row per group found by `group_near_duplicates`, with all columns unchanged.

    The row with the smallest id is kept, nulls last, with ties broken by a hash of the text.
    Among rows with the same id and text, the choice is arbitrary.
    """
    grouped = _with_group_representative(
        docs, shingle_words, max_distance, max_tree_size
    )
    key_stats = grouped.groupBy("key").agg(
        *named(stays="bool_or(key = first.key)", copies="count(*)")
    )
    duplicate_keys = broadcast_if_small(
        stage(key_stats.filter("NOT stays OR copies > 1"), "near_copies")
    )

    keyed_docs = docs.selectExpr("struct(*) AS document", f"{DOCUMENT_KEY} AS key")
    deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti")
    retained_keys = duplicate_keys.filter("stays")
    if not retained_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(retained_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("document.*")


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int, max_tree_size: int
) -> DataFrame:
    """Return `doc_id`, `key`, `fingerprint` and `first` (the group representative's id and key)."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    batches.ship_package(docs.sparkSession)
    simhash_udf = batches.text_udf(
        partial(_fingerprints, shingle_words=shingle_words), "bigint"
    )
    hashed = docs.select(
        "doc_id", *named(key=DOCUMENT_KEY), simhash_udf("text").alias("fingerprint")
    )
    hashed = stage(hashed, "fingerprints")

    # Deduplicate by fingerprint so exact duplicates are processed only once from here on.
    representative = "min(struct(isnull(doc_id) AS lacks_id, doc_id, key))"
    distinct = stage(
        hashed.groupBy("fingerprint").agg(*named(first=representative)), "distinct"
    )
    links = link_fingerprints(
        distinct.select("fingerprint"), max_distance, max_tree_size
    )
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    linked = stage(distinct.join(components, "fingerprint"), "linked")
    groups = linked.drop("first").join(
        per_key(linked, "leader", first="min(first)"), "leader"
    )
    singletons = distinct.join(linked, "fingerprint", "left_anti")
    return hashed.join(singletons.unionByName(groups.drop("leader")), "fingerprint")


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = batches.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingle_starts = batches.concat_ranges(offsets[:-1], shingle_counts)
    shingle_stops = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )

    # Join all words with single spaces so each shingle is a contiguous slice of one buffer.
    word_list = batches.list_array(words.cast(pa.binary()), np.array([0, len(words)]))
    joined = pc.binary_join(word_list, b" ")[0].as_py()
    byte_offsets = batches.sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    byte_ranges = zip(
        memoryview(byte_offsets[shingle_starts]),
        memoryview(byte_offsets[shingle_stops] - 1),
    )
    digests = (
        xxh64_intdigest(joined[start:stop], HASH_SEED) for start, stop in byte_ranges
    )
    hashes = np.fromiter(digests, np.uint64, len(shingle_starts))

    fingerprints = np.zeros(len(texts), np.uint64)
    has_shingles = shingle_counts > 0
    shingle_offsets = batches.sizes_to_offsets(shingle_counts)[:-1][has_shingles]
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), shingle_offsets)
        fingerprints[has_shingles] |= (2 * votes > shingle_counts[has_shingles]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))
