"""Compact repeated edges into unitigs (nonbranching paths), verify them and remove their words.

Each k-word window is an edge from the node of its first k - 1 words to that of its last k - 1. A
document's run of repeated edges is a walk in that graph. A junction is a node where walks branch,
merge, start or end. Splitting every walk at its junctions yields unitigs: paths that walks always
traverse in full. A window is therefore a duplicate if and only if its unitig's text occurs at two
or more source positions, so one comparison per unitig verifies all of its windows.

Edge label or node hash collisions only add walks or splits. They never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventfeat.functions import Sql, named, struct
from eventfeat.llm.common.staging import per_key, stage
from eventfeat.llm.common.text import (
    DOCUMENT_KEY,
    TEXT,
    WORD_PATTERN,
    slice_array,
    expand_struct,
    gaps_between,
    indices,
    let,
    find_matches,
    merge_spans,
)
from eventfeat.llm.substring_dedup.edges import find_repeated_runs

WINDOW_WORDS = 35

# Bytes of text per bucket when counting edges. The edges use ten times as much memory as the text.
BUCKET_BYTES = 8 << 20


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the input.

    All occurrences are removed, including the first and repeats within one document. Each input
    row yields `doc_id`, `n_words`, `n_removed`, the `removed` spans (zero-based, half-open word
    ranges) and `text` (the remaining words joined by single spaces).

    Null text has no words, and text shorter than a window keeps all its words. Long texts are not
    truncated. Each row is a separate document even if its id is null or repeated, so duplicate
    rows match each other. Empty input gives empty output, and other columns are not read.
    """
    if window < 2:
        raise ValueError(f"a window needs at least two words, not {window}")
    texts = docs.selectExpr(
        "doc_id",
        f"{TEXT} AS text",
        f"{DOCUMENT_KEY} AS key",
        # Rows with the same source share candidate runs, which adds work but is still correct.
        "coalesce(bigint(doc_id), xxhash64(text)) AS source",
    )
    runs = stage(find_repeated_runs(texts, window, bucket_bytes), "runs")
    occurrences = stage(_extract_run_passages(texts, runs, window), "visits")
    # Deduplicate passages, so even one shared by a third of all documents becomes a single walk.
    walks = stage(
        occurrences.groupBy("digest", "passage")
        .agg(*named(copies="count(*)"))
        .selectExpr("*", "monotonically_increasing_id() AS walk"),
        "walks",
    )
    unitigs = stage(_split_into_unitigs(walks, window), "unitigs")
    spans = stage(_find_duplicate_spans(unitigs, occurrences), "repeated_spans")

    gaps = gaps_between("spans", "size(words)")
    remaining_words = f"flatten(transform({gaps}, gap -> {slice_array('words', 'gap.start', 'gap.stop')}))"
    result = struct(
        n_words="bigint(size(words))",
        n_removed="bigint(size(words) - size(kept))",
        removed="coalesce(spans, array())",
        text="concat_ws(' ', kept)",
    )
    result = let(
        result,
        words=find_matches("text", WORD_PATTERN),
        kept=f"if(isnull(spans), words, {remaining_words})",
    )
    return texts.join(spans, "key", "left").selectExpr("doc_id", expand_struct(result))


def _extract_run_passages(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Return each run's source position (`key`, `start`), `passage` text and `digest`."""
    stop = f"least(run.start + run.edges + {window - 1}, size(words))"
    occurrence = struct(start="run.start", passage=_passage("words", "run.start", stop))
    in_bounds_runs = f"filter(runs, run -> run.start + {window} <= size(words))"
    occurrence_array = let(
        f"transform({in_bounds_runs}, run -> {occurrence})",
        words=find_matches("text", WORD_PATTERN),
    )
    occurrences = texts.join(runs, "source").selectExpr(
        "key", f"inline({occurrence_array})"
    )
    return occurrences.selectExpr("*", f"{_digest('passage')} AS digest")


def _split_into_unitigs(walks: DataFrame, window: int) -> DataFrame:
    """Split walks at junctions and return each segment's `start`, `stop` and `unitig` digest."""
    node_words = window - 1
    last_position = f"size(hashes) - {node_words}"
    context_hash = f"xxhash64(hashes[place - 1], hashes[place + {node_words}])"
    nodes = (
        walks.selectExpr(
            "walk", "transform(split(passage, ' '), word -> xxhash64(word)) AS hashes"
        )
        .selectExpr("*", f"explode(sequence(0, {last_position})) AS place")
        .selectExpr(
            "walk",
            "place",
            f"xxhash64(slice(hashes, place + 1, {node_words})) AS node",
            f"if(place IN (0, {last_position}), NULL, {context_hash}) AS way_through",
        )
    )
    # A walk's endpoints have a null `way_through`, which alone makes the min and max differ.
    is_junction = "min(coalesce(way_through, -1)) < max(coalesce(way_through, 1))"
    junctions = per_key(nodes, "node", is_junction=is_junction).filter("is_junction")
    split_points = (
        nodes.join(junctions, "node", "left_semi")
        .groupBy("walk")
        .agg(*named(cuts="sort_array(collect_list(place))"))
    )
    start = "cuts[cut - 1]"
    stop = f"cuts[cut] + {node_words}"
    unitig = struct(
        start=start, stop=stop, unitig=_digest(_passage("words", start, stop))
    )
    unitig_array = let(
        f"transform({indices('1', 'size(cuts)')}, cut -> {unitig})",
        words="split(passage, ' ')",
    )
    return walks.join(split_points, "walk").selectExpr(
        "digest", "copies", f"inline({unitig_array})"
    )


def _find_duplicate_spans(unitigs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the merged `spans` of unitigs that occur more than once, per document `key`."""
    duplicates = per_key(unitigs, "unitig", places="sum(copies)").filter("places > 1")
    walk_spans = per_key(
        unitigs.join(duplicates, "unitig", "left_semi"),
        "digest",
        spans=merge_spans("collect_list(struct(start, stop))"),
    )
    absolute_span = struct(start="start + span.start", stop="start + span.stop")
    return (
        occurrences.select("key", "start", "digest")
        .join(walk_spans, "digest")
        .selectExpr(
            "key", f"explode(transform(spans, span -> {absolute_span})) AS span"
        )
        .groupBy("key")
        .agg(*named(spans=merge_spans("collect_set(span)")))
    )


def _passage(words: Sql, start: Sql, stop: Sql) -> Sql:
    return f"concat_ws(' ', {slice_array(words, start, stop)})"


def _digest(passage: Sql) -> Sql:
    return f"unhex(sha2({passage}, 256))"
