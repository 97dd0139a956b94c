"""Equal-sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start evenly distributed. Each iteration joins every document to its neighbours'
shards and proposes the move that would most reduce the edge cut. Moves are approved in order of
gain, as long as swaps and spare capacity keep every shard within its quota. Unlinked documents
then fill the remaining capacity. See Ugander and Backstrom, "Balanced Label Propagation for
Partitioning Massive Graphs" (2013).

All row-level work is Spark SQL. Only counts per shard pair are collected to the driver.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from eventfeat.functions import Sql, array, named
from eventfeat.llm.common.staging import per_key, stage
from eventfeat.llm.common.text import DOCUMENT_KEY, TEXT
from eventfeat.operators.reshape import create_literal_table
from eventfeat.session import get_shuffle_partitions

log = logging.getLogger(__name__)

NUM_SHARDS = 24
MAX_ITERATIONS = 12

# Moves are counted and approved per shard pair; this limit keeps that table small.
MAX_SHARDS = 256

# Propagation has converged when two iterations reduce the cut by less than this fraction of links.
MIN_IMPROVEMENT = 0.01

_UNLINKED = -1

Move = tuple[int, int]


def compute_text_metadata(docs: DataFrame) -> DataFrame:
    """Compute and stage each row's `doc_id`, `key`, and text `bytes`, `crc32` and `text_hash`."""
    metadata_cols = named(
        key=DOCUMENT_KEY,
        bytes=f"bigint(octet_length({TEXT}))",
        crc32=f"crc32({TEXT})",
        text_hash=f"xxhash64({TEXT})",
    )
    return stage(docs.select("doc_id", *metadata_cols), "text_descriptions")


def link_groups(df: DataFrame, group_col: str) -> DataFrame:
    """Return links `a`, `b` from each document to the smallest id in its non-null `group_col`."""
    hubs = per_key(df, group_col, b="min(doc_id)", members="count(doc_id)").filter(
        "members > 1"
    )
    return (
        df.selectExpr(group_col, "doc_id AS a")
        .join(hubs, group_col)
        .filter("a != b")
        .select("a", "b")
    )


def assign_shards(
    df: DataFrame,
    links: DataFrame,
    shards: int = NUM_SHARDS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous `slot` within it, replacing any such columns.

    Shard sizes differ by at most one row, and few `links` (`doc_id` pairs `a`, `b`) cross shards.
    A group too large for one shard is split. The result is independent of row order and
    partitioning; ties are broken by hash. Rows should be narrow: see `compute_text_metadata`
    and `write_shards`.

    Every row gets its own slot. Links are undirected and deduplicated, and are ignored if they
    reference a null, unknown or non-unique id. Empty input gives empty output.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_SHARDS}, not {shards}"
        )
    df = df.drop("shard", "slot").selectExpr("doc_id", "struct(*) AS document")
    base_size, remainder = divmod(df.count(), shards)
    quotas = [base_size + (shard < remainder) for shard in range(shards)]
    placement = _propagate_labels(
        _build_directed_edges(df, links), quotas, max_iterations
    )

    assigned = df.join(placement.wishes.select("doc_id", "shard"), "doc_id", "left")
    numbered = _numbered(
        assigned.fillna({"shard": _UNLINKED}), ["shard"], "xxhash64(document)"
    )
    # Unlinked rows fill the shards in order, each from its last slot downwards.
    free_slots = [quota - placement.loads[shard] for shard, quota in enumerate(quotas)]
    offsets = array(f"{offset}L" for offset in accumulate(free_slots[:-1], initial=0))
    last_slots = array(f"{quota - 1}L" for quota in quotas)
    is_linked = f"shard != {_UNLINKED}"
    fill_shard = f"size(filter({offsets}, first -> first <= place)) - 1"
    return numbered.selectExpr(
        "*", f"if({is_linked}, shard, {fill_shard}) AS home"
    ).selectExpr(
        "document.*",
        "home AS shard",
        f"if({is_linked}, place, {last_slots}[home] - (place - {offsets}[home])) AS slot",
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write `docs` as Parquet to a new directory, partitioned by `shard` and with a `slot` column.

    `assignment` is the output of `assign_shards` on `compute_text_metadata(docs)`. Multiple tasks
    write each shard, one slot range each. Rows with equal id and text get their slots in any order.
    """

    def with_copy_number(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", "row_number() OVER (PARTITION BY key ORDER BY key) AS copy"
        )

    keyed_docs = docs.drop("shard", "slot").selectExpr(
        "struct(*) AS document", f"{DOCUMENT_KEY} AS key"
    )
    slots = assignment.select("key", "shard", "slot")
    assigned = with_copy_number(keyed_docs).join(
        with_copy_number(slots), ["key", "copy"]
    )
    sorted_docs = assigned.select("document.*", "shard", "slot").orderBy(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


@dataclass(frozen=True)
class _Placement:
    """Each linked document's current `shard` and proposed `target`, with aggregate counts."""

    wishes: DataFrame
    loads: Counter[int]
    requests: Counter[Move]
    cut_edges: int


def _build_directed_edges(df: DataFrame, links: DataFrame) -> DataFrame:
    """Return each valid link in both directions; `leads` marks a higher-degree `neighbour`."""
    edges = links.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, neighbour)"
    )
    edges = stage(edges.distinct(), "links")
    degrees = (
        df.selectExpr("doc_id", "true AS is_row")
        .unionByName(edges.selectExpr("doc_id", "false AS is_row"))
        .transform(
            per_key, "doc_id", uses="count_if(is_row)", degree="count_if(NOT is_row)"
        )
        .filter("uses = 1 AND degree > 0")
    )
    neighbour_degrees = degrees.selectExpr(
        "doc_id AS neighbour", "degree AS their_degree"
    )
    is_leader = (
        "their_degree > degree OR (their_degree = degree AND neighbour < doc_id)"
    )
    with_degrees = edges.join(degrees, "doc_id").join(neighbour_degrees, "neighbour")
    return stage(
        with_degrees.selectExpr("doc_id", "neighbour", f"{is_leader} AS leads"), "edges"
    )


def _propagate_labels(
    edges: DataFrame, quotas: Sequence[int], max_iterations: int
) -> _Placement:
    """Run label propagation and return the placement with the smallest edge cut seen."""
    linked_docs = edges.selectExpr("doc_id", f"{_UNLINKED} AS shard").distinct()
    labels = _numbered(linked_docs, ["shard"], "xxhash64(doc_id)").selectExpr(
        "doc_id", f"int(place % {len(quotas)}) AS shard"
    )
    min_reduction = MIN_IMPROVEMENT * edges.count()
    history = []
    labels = stage(labels, "labels")
    for iteration in range(max_iterations + 1):
        # Alternate which end of an edge may move; if both moved, they would only swap shards.
        placement = _propose_moves(edges, labels, follow_leaders=iteration % 2 == 0)
        history.append(placement)
        log.info("iteration %d: %d links are cut", iteration, placement.cut_edges // 2)
        converged = (
            iteration >= 2
            and history[-3].cut_edges - placement.cut_edges < min_reduction
        )
        if placement.cut_edges == 0 or converged or iteration == max_iterations:
            break
        labels = _apply_moves(placement, _allocate_moves(placement, quotas))
    return min(history, key=lambda placement: placement.cut_edges)


def _propose_moves(
    edges: DataFrame, labels: DataFrame, follow_leaders: bool
) -> _Placement:
    """Count each document's neighbours per shard and propose the move with the highest gain."""
    neighbour_counts = (
        edges.join(
            labels.selectExpr("doc_id AS neighbour", "shard AS target"), "neighbour"
        )
        .groupBy("doc_id", "target")
        .agg(*named(votes="count(*)", open=f"bool_or(leads = {follow_leaders})"))
        .groupBy("doc_id")
        .agg(
            *named(
                tally="collect_list(struct(votes, xxhash64(doc_id, target), target, open))"
            )
        )
    )

    def sum_votes(condition: Sql) -> Sql:
        return f"aggregate(tally, 0L, (total, entry) -> total + if({condition}, entry.votes, 0))"

    vote_cols = named(
        held=sum_votes("entry.target = shard"),
        cut=sum_votes("entry.target != shard"),
        best="array_max(filter(tally, entry -> entry.open))",
    )
    move_cols = named(
        gain="best.votes - held", target="if(best.votes > held, best.target, shard)"
    )
    proposals = labels.join(neighbour_counts, "doc_id").select(
        "doc_id", "shard", *vote_cols
    )
    proposals = stage(proposals.select("doc_id", "shard", "cut", *move_cols), "wishes")

    loads = Counter()
    requests = Counter()
    cut_edges = 0
    totals = proposals.groupBy("shard", "target").agg(F.count("*"), F.sum("cut"))
    for shard, target, doc_count, cut_count in totals.collect():
        loads[shard] += doc_count
        cut_edges += cut_count
        if target != shard:
            requests[shard, target] = doc_count
    return _Placement(proposals, loads, requests, cut_edges)


def _allocate_moves(placement: _Placement, quotas: Sequence[int]) -> dict[Move, int]:
    """Return approved move counts per shard pair: balanced swaps, then moves into free slots."""
    requests = placement.requests
    approved = {
        move: min(count, requests[move[::-1]])
        for move, count in sorted(requests.items())
    }
    free_slots = [quota - placement.loads[shard] for shard, quota in enumerate(quotas)]
    # Moves out of a shard free up slots, which a second pass allocates.
    for shard, target in [*approved, *approved]:
        extra_moves = min(
            requests[shard, target] - approved[shard, target], free_slots[target]
        )
        approved[shard, target] += extra_moves
        free_slots[target] -= extra_moves
        free_slots[shard] += extra_moves
    return {move: count for move, count in approved.items() if count}


def _apply_moves(placement: _Placement, approved: Mapping[Move, int]) -> DataFrame:
    """Return each linked document's shard after applying the approved moves."""
    if not approved:
        return placement.wishes.select("doc_id", "shard")
    schema = "shard int, target int, granted bigint"
    entries = [(*m, n) for m, n in approved.items()]
    move_limits = broadcast(
        create_literal_table(placement.wishes.sparkSession, schema, entries)
    )
    proposals = placement.wishes.join(move_limits, ["shard", "target"], "left")
    if all(count == placement.requests[move] for move, count in approved.items()):
        return proposals.selectExpr(
            "doc_id", "if(isnull(granted), shard, target) AS shard"
        )

    candidates = proposals.filter("isnotnull(granted)").selectExpr("*", "-gain AS loss")
    ranked = _numbered(
        candidates, ["shard", "target"], "xxhash64(doc_id)", first_by=["loss"]
    )
    labels = ranked.selectExpr("doc_id", "if(place < granted, target, shard) AS shard")
    unchanged = proposals.filter("isnull(granted)").select("doc_id", "shard")
    return stage(labels.unionByName(unchanged), "labels")


def _numbered(
    df: DataFrame, keys: Sequence[str], hash_expr: Sql, first_by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number `place` per group, ordered by `first_by` and then `hash_expr`.

    The hash's high bits split each group into buckets, which are counted and numbered separately.
    """
    bucket_bits = (8 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucketed = df.selectExpr(
        "*",
        f"{hash_expr} AS draw",
        f"shiftright({hash_expr}, {64 - bucket_bits}) slice",
    )
    order_cols = [*first_by, "slice"]
    bucket_keys = [*keys, *order_cols]
    running_total = f"sum(count) OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_cols)})"
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .selectExpr(*bucket_keys, f"{running_total} - count AS before")
    )
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY draw)"
    )
    return bucketed.join(offsets, bucket_keys).selectExpr(
        *df.columns, f"before + {row_number} - 1 AS place"
    )
