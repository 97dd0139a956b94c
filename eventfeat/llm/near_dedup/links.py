"""Link all fingerprints within a Hamming radius without enumerating every matching pair.

Fingerprints are split into bit blocks. Two fingerprints within the radius differ in at most
`radius` blocks, so sharding on every combination of matching blocks puts them together in at least
one shard. Each shard is indexed by a BK-tree. A regular shard's tree is used by only one task and
is built locally in that task.

A skewed shard is usually dominated by one large cluster of near-duplicates, which does not need
pairwise comparison. The tree for a connected subset of the cluster (its core) is broadcast, and any
fingerprint with a match in it joins the cluster. Only the unmatched ones search the whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, desc

from eventfeat.functions import array, named
from eventfeat.llm.common.batches import ship_package
from eventfeat.llm.common.staging import broadcast_if_small, stage
from eventfeat.llm.near_dedup.bk_forest import BkForest
from eventfeat.session import get_shuffle_partitions

MAX_TREE_SIZE = 5_000
MAX_RADIUS = 10

# Total node limit (32 bytes each) across broadcast trees. The largest shards take priority.
MAX_BROADCAST_NODES = 500_000

# Blocks are added until uniformly distributed fingerprints would give shards of at most this size.
_TARGET_SHARD_SIZE = 256


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_tree_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all distinct `fingerprint` values within `radius`.

    A shard larger than `max_tree_size` is treated as skewed and split into slices of about that
    size, each with its own tree. A task emits at most one edge per input fingerprint.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"the radius must be from 0 to {MAX_RADIUS} bits, not {radius}"
        )
    ship_package(fingerprints.sparkSession)
    masks = compute_shard_masks(fingerprints.count(), radius)
    shard_keys = array(f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks)
    sharded = fingerprints.selectExpr("fingerprint", f"explode({shard_keys}) AS shard")
    slice_counts = sharded.groupBy("shard").agg(
        *named(slices=f"ceil(count(*) / {max_tree_size})")
    )
    skewed_shards = stage(slice_counts.filter("slices > 1"), "crowded_shards")
    search_columns = [
        "shard AS tree",
        "fingerprint",
        "true AS is_node",
        "true AS is_query",
    ]
    if skewed_shards.isEmpty():
        return _run_searches(sharded.selectExpr(*search_columns), radius)

    with_slice_counts = sharded.join(broadcast_if_small(skewed_shards), "shard", "left")
    regular_searches = with_slice_counts.filter("isnull(slices)").selectExpr(
        *search_columns
    )
    skewed_rows = with_slice_counts.filter("slices > 1").selectExpr(
        "*", "pmod(xxhash64(fingerprint), slices) slice"
    )
    cores = _find_shard_cores(skewed_rows, skewed_shards, radius, max_tree_size)
    skewed_rows = stage(_assign_anchors(skewed_rows, cores, radius), "crowd")
    anchor_links = skewed_rows.filter("anchor != fingerprint").selectExpr(
        "anchor AS a", "fingerprint AS b"
    )
    searches = regular_searches.unionByName(
        _build_unanchored_searches(skewed_rows, max_tree_size)
    )
    return _run_searches(searches, radius).unionByName(anchor_links)


def compute_shard_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` match under one."""
    matching_blocks = 1
    while num_fingerprints > _TARGET_SHARD_SIZE << (
        64 * matching_blocks // (matching_blocks + radius)
    ):
        matching_blocks += 1
    num_blocks = matching_blocks + radius
    bounds = pairwise(64 * block // num_blocks for block in range(num_blocks + 1))
    block_masks = [(1 << stop) - (1 << start) for start, stop in bounds]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, matching_blocks)],
        np.uint64,
    )
    return masks.view(np.int64).tolist()


def _find_shard_cores(
    skewed_rows: DataFrame, skewed_shards: DataFrame, radius: int, max_tree_size: int
) -> pa.Table:
    """For the most skewed shards, return the largest connected component of the first slice.

    One member of each core is its `anchor`. Shards without a core cost more to search but lose
    no links.
    """

    def find_largest_component(table: pa.Table) -> pa.Table:
        shards = table["shard"].to_numpy()
        fingerprints = np.sort(table["fingerprint"].to_numpy())
        roots = np.arange(len(table))
        for query_idx, match_idx in BkForest(shards, fingerprints).search(
            shards, fingerprints, radius
        ):
            roots = _union_sets(roots, query_idx, match_idx)
        core = fingerprints[roots == np.bincount(roots).argmax()][:max_tree_size]
        anchors = np.full(len(core), core[0])
        return pa.table(
            {"shard": shards[: len(core)], "fingerprint": core, "anchor": anchors}
        )

    largest_shards = skewed_shards.orderBy(desc("slices"), "shard").limit(
        MAX_BROADCAST_NODES // max_tree_size
    )
    first_slices = skewed_rows.filter("slice = 0").join(
        broadcast(largest_shards), "shard", "left_semi"
    )
    schema = "shard bigint, fingerprint bigint, anchor bigint"
    return (
        first_slices.groupBy("shard")
        .applyInArrow(find_largest_component, schema)
        .toArrow()
    )


def _assign_anchors(skewed_rows: DataFrame, cores: pa.Table, radius: int) -> DataFrame:
    """Add the `anchor` of each row's shard core, or null if no core member is within `radius`."""
    core_shards, core_fingerprints, core_anchors = (
        column.to_numpy() for column in cores.columns
    )
    sc = skewed_rows.sparkSession.sparkContext
    broadcast_cores = sc.broadcast(
        (BkForest(core_shards, core_fingerprints), core_anchors)
    )

    @arrow_udf("bigint")
    def lookup_anchor(shards: pa.Array, fingerprints: pa.Array) -> pa.Array:
        forest, anchors = broadcast_cores.value
        queries = fingerprints.to_numpy()
        matches = np.full(len(shards), -1)
        for query_idx, match_idx in forest.search(
            shards.to_numpy(), queries, radius, one_is_enough=True
        ):
            matches[query_idx] = match_idx
        return pa.array(anchors).take(pa.array(matches, mask=matches < 0))

    repartitioned = skewed_rows.repartition(
        get_shuffle_partitions(skewed_rows.sparkSession), "fingerprint"
    )
    return repartitioned.withColumn("anchor", lookup_anchor("shard", "fingerprint"))


def _build_unanchored_searches(skewed_rows: DataFrame, max_tree_size: int) -> DataFrame:
    """Build node and query rows so unanchored fingerprints search every slice of their shard."""
    unanchored_by_shard = skewed_rows.filter("isnull(anchor)").groupBy("shard")
    bucket_counts = stage(
        unanchored_by_shard.agg(*named(lots=f"ceil(count(*) / {max_tree_size})")),
        "loose_lots",
    )
    candidates = skewed_rows.join(broadcast_if_small(bucket_counts), "shard")
    nodes = candidates.selectExpr(
        "*", "explode(sequence(0, lots - 1)) AS lot", "true AS is_node"
    )
    queries = candidates.filter("isnull(anchor)").selectExpr(
        "* EXCEPT (slice)",
        "explode(sequence(0, slices - 1)) AS slice",
        "pmod(xxhash64(fingerprint), lots) AS lot",
        "false AS is_node",
    )
    return nodes.unionByName(queries).selectExpr(
        "xxhash64(shard, slice, lot) AS tree",
        "fingerprint",
        "is_node",
        "NOT is_node AS is_query",
    )


def _run_searches(searches: DataFrame, radius: int) -> DataFrame:
    by_tree = searches.repartition("tree").sortWithinPartitions("tree")
    return by_tree.mapInArrow(
        partial(_search_trees, radius=radius), "a bigint, b bigint"
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tree(batches):
        trees, fingerprints, is_node, is_query = (
            column.to_numpy() for column in table.columns
        )
        distinct, fingerprint_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        query_ids = fingerprint_ids[is_query]
        node_ids = fingerprint_ids[is_node]
        forest = BkForest(trees[is_node], fingerprints[is_node])
        for query_idx, match_idx in forest.search(
            trees[is_query], fingerprints[is_query], radius
        ):
            roots = _union_sets(roots, query_ids[query_idx], node_ids[match_idx])
        is_non_root = distinct[roots] != distinct
        yield pa.record_batch(
            {"a": distinct[roots[is_non_root]], "b": distinct[is_non_root]}
        )


def _rebatch_by_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by `tree` so that no tree is split across tables."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        trees = table["tree"].to_numpy()
        last_tree_start = int(np.searchsorted(trees, trees[-1]))
        if last_tree_start:
            yield table[:last_tree_start]
        buffered = table[last_tree_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find) and return the smallest member of each element's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
