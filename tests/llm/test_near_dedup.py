import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from eventfeat.llm import jobs
from eventfeat.llm.near_dedup.bk_forest import BkForest
from eventfeat.llm.near_dedup.components import connected_components
from eventfeat.llm.near_dedup.links import link_fingerprints, compute_shard_masks
from eventfeat.llm.near_dedup.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_multiset,
    documents,
    random_text,
    table,
    words_of,
)


def simhash(text):
    words = words_of(ascii_lower(text))
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def find_near_duplicate_pairs(fingerprints, radius=4):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def reference_near_dedup(rows):
    hashed = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in hashed]
    groups = components(fingerprints, find_near_duplicate_pairs(fingerprints))
    for doc_id, doc_hash in hashed:
        ids = [
            key
            for key, other_hash in hashed
            if key is not None and other_hash in groups[doc_hash]
        ]
        yield doc_id, f"{doc_hash:016x}", min(ids, default=None)


def random_walk_fingerprints(count):
    """Generate fingerprints by random walk so many pairs fall just inside or outside the radius."""
    rng, fingerprints = random.Random(0), []
    for i in range(count):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            fingerprints[-1] ^ flip_mask if i % 25 else rng.getrandbits(64)
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_near_dedup_matches_reference_on_corpus(spark, corpus_dir, corpus_texts):
    assert to_multiset(jobs.simhash_near_dedup(spark, corpus_dir)) == to_multiset(
        reference_near_dedup(corpus_texts.items())
    )


def test_grouping_with_small_trees_handles_skew_and_edge_cases(spark):
    rows = [(n, f"{random_text(400, 'hot')} {random_text(3, n)}") for n in range(60)]
    rows += [
        (60, "five words tie on bits"),
        (61, random_text(100_000, "long")),
        *EDGE_CASE_ROWS,
    ]
    grouped_df = group_near_duplicates(documents(spark, rows), max_tree_size=4)
    actual_df = grouped_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id"
    )
    assert to_multiset(actual_df) == to_multiset(reference_near_dedup(rows))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(
        spark,
        [(7, random_text(80, 1).upper()), (3, random_text(80, 1)), *EDGE_CASE_ROWS],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [3, 900, 903, 904, 905, 905, None, -(2**62)]
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in expected
    )


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_forest_radius_search_matches_brute_force(radius):
    fingerprints = random_walk_fingerprints(400)
    tree_ids = fingerprints & 1
    actual = [
        pair
        for batch in BkForest(tree_ids, fingerprints).search(
            tree_ids, fingerprints, radius
        )
        for pair in zip(*batch)
    ]
    within_radius = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    assert sorted(actual) == sorted(
        zip(*np.nonzero(within_radius & (tree_ids[:, None] == tree_ids)))
    )


@pytest.mark.parametrize("count", [0, 10**8, 10**11])
def test_near_duplicates_share_a_shard_at_every_corpus_size(count):
    masks = compute_shard_masks(count, radius=4)
    rng = random.Random(0)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_links_produce_same_components_as_brute_force(spark):
    fingerprints = random_walk_fingerprints(400).tolist()
    df = table(spark, [(value,) for value in fingerprints], fingerprint=pa.int64())
    links = link_fingerprints(df, radius=4, max_tree_size=3).collect()
    assert components(fingerprints, links) == components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 60, 10_000])
def test_dense_cluster_components_are_exact_for_any_broadcast_limit(
    spark, monkeypatch, broadcast_nodes
):
    """Cover two dense clusters that share shards, with outliers that are linked late or never."""
    monkeypatch.setattr(
        "eventfeat.llm.near_dedup.links.MAX_BROADCAST_NODES", broadcast_nodes
    )
    rng = random.Random(0)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(36), rng.randint(1, 7)))
        for centre in [0] * 500 + [2**20 - 1] * 200
    }
    expected = components(fingerprints, find_near_duplicate_pairs(fingerprints))
    assert (
        len(expected[min(fingerprints)]) > 100 and min(map(len, expected.values())) == 1
    )
    df = table(spark, [(value,) for value in fingerprints], fingerprint=pa.int64())
    links = link_fingerprints(df, radius=4, max_tree_size=60).collect()
    assert components(fingerprints, links) == expected


def test_dense_cluster_emits_at_most_one_link_per_node_and_shard(spark):
    df = spark.range(2**11).selectExpr("id AS fingerprint")
    links = link_fingerprints(df, radius=4, max_tree_size=100).collect()
    assert len(links) <= 5 * 2**11 and len(components(range(2**11), links)[0]) == 2**11


def test_connected_components_of_chain_and_star_graphs(spark):
    pairs = (
        [(n, n + 1) for n in range(25)]
        + [(999, n) for n in range(100, 200)]
        + [(50, 50)]
    )
    roots = dict(
        connected_components(table(spark, pairs, a=pa.int64(), b=pa.int64())).collect()
    )
    assert len(roots) == 26 + 101 and len(set(roots.values())) == 2
    assert all((node < 100) == (root < 100) for node, root in roots.items())
