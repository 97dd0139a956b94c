import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa

from eventfeat.llm import jobs
from eventfeat.llm.sharding import (
    assign_shards,
    compute_text_metadata,
    link_groups,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, table


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    sizes = Counter(row.shard for row in assignments)
    assert set(sizes) <= set(range(num_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    slots = sorted((row.shard, row.slot) for row in assignments)
    assert slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_duplicates_are_colocated_in_balanced_shards(spark, corpus_dir, corpus_texts):
    assignments = jobs.balanced_shards(spark, corpus_dir).collect()
    assert_shards_balanced_and_contiguous(assignments, 24)
    encoded = {doc_id: text.encode() for doc_id, text in corpus_texts.items()}
    expected = [
        (key, len(text) + 8, zlib.crc32(text), "rows") for key, text in encoded.items()
    ]
    assert to_multiset(row[:4] for row in assignments) == to_multiset(expected)
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[encoded[row.doc_id]].add(row.shard)
    assert len(shards_by_text) < len(assignments) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )


def test_swaps_colocate_communities_when_shards_are_at_capacity(spark):
    rng = random.Random(0)
    pairs = [
        (node, node // 40 * 40 + rng.randrange(40))
        for node in range(160)
        for _ in range(6)
    ]
    links_df = table(spark, pairs, a=pa.int64(), b=pa.int64())
    docs_df = spark.range(160).selectExpr(
        "id AS doc_id", "'old' AS shard", "'mine' AS place"
    )
    assignments = assign_shards(docs_df, links_df, shards=4).collect()
    assert_shards_balanced_and_contiguous(assignments, 4)
    assert {row.place for row in assignments} == {"mine"}
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    # Random shard assignment would cut 75% of the links.
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in pairs) < 0.3 * len(pairs)


def test_skewed_group_fills_most_of_a_shard(spark):
    rows = [(n, "hot" if n % 3 == 0 else f"pair {n // 3}") for n in range(180)]
    metadata_df = compute_text_metadata(documents(spark, rows))
    links_df = link_groups(metadata_df, "text_hash")
    assignments = assign_shards(
        metadata_df, links_df, shards=6, max_iterations=3
    ).collect()
    assert_shards_balanced_and_contiguous(assignments, 6)
    assert links_df.count() == 59 + 60
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id % 3 == 0).values())
        >= 18
    )


def test_edge_cases_are_sharded_deterministically_and_written(
    spark, tmp_path, configure
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    pairs = [(900, 901), (901, 900), (902, 902), (903, 904), (903, 12345), (None, 902)]
    metadata_df = compute_text_metadata(docs_df)
    links_df = table(spark, pairs, a=pa.int64(), b=pa.int64())
    write_shards(
        docs_df,
        assign_shards(metadata_df, links_df, shards=3),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select(*docs_df.columns)) == to_multiset(docs_df)
    assert_shards_balanced_and_contiguous(written_df.collect(), 3)
    assert (
        written_df.filter("doc_id IN (900, 901)").select("shard").distinct().count()
        == 1
    )

    configure("spark.sql.shuffle.partitions", "1")
    rerun_df = assign_shards(metadata_df.repartition(5), links_df, shards=3)
    assignment_cols = ["doc_id", "shard", "slot"]
    assert to_multiset(rerun_df.select(*assignment_cols)) == to_multiset(
        written_df.select(*assignment_cols)
    )
