"""Redact PII from text, along with the terms that disclose it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventfeat.functions import Sql, named, struct
from eventfeat.llm.common.staging import broadcast_if_small, stage
from eventfeat.llm.common.text import (
    TEXT,
    to_code_points,
    slice_code_points,
    expand_struct,
    gaps_between,
    let,
    find_match_spans,
    merge_spans,
)
from eventfeat.llm.pii.disclosure import (
    TERM_PATTERN,
    DisclosureSettings,
    revealing_terms,
    extract_terms,
)
from eventfeat.llm.pii.entities import ENTITY_TYPES, find_entity_spans, span

# Span `kind` values for terms that disclose an entity.
GENERALISED = "generalised"
REMOVED = "removed"


def sanitise(
    docs: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Return the `doc_id`, sanitised `text` and redacted `spans` of each input row.

    Entities are replaced with placeholders such as `[EMAIL]`. Terms that disclose an entity are
    generalised or replaced with `[REMOVED]` everywhere, even in documents that never mention it.
    Spans are sorted and have a `kind`, plus `start` and `stop` code point offsets into the input.
    Overlapping spans are all reported, but are replaced together by the first one's placeholder.

    Null texts stay null and have no spans. Long texts are not truncated. Every input row produces
    an output row and counts as a document, including duplicates and rows with null ids. Empty
    input returns no rows, and other columns are not read.
    """
    output_span = struct(kind="span.kind", start="span.start", stop="span.stop")
    return _sanitise_documents(docs.select("doc_id", "text"), settings).selectExpr(
        "document.doc_id",
        "sanitised AS text",
        f"transform(spans, span -> {output_span}) AS spans",
    )


def sanitise_in_place(
    docs: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Rewrite `text` as `sanitise` does, preserving all rows and other columns of `docs`."""
    sanitised_doc = (
        col("document").withField("text", col("sanitised")).alias("document")
    )
    return (
        _sanitise_documents(docs, settings).select(sanitised_doc).select("document.*")
    )


def _sanitise_documents(docs: DataFrame, settings: DisclosureSettings) -> DataFrame:
    keyed_docs = docs.selectExpr(
        "struct(*) AS document", f"xxhash64({TEXT}) AS text_hash"
    )
    text = "coalesce(document.text, '')"
    kind = f"if(generalise, '{GENERALISED}', '{REMOVED}')"
    terms = stage(
        revealing_terms(docs, settings).selectExpr("term", f"{kind} AS kind"), "terms"
    )
    # Identical texts share an entry. Hash collisions are safe because terms are re-matched below.
    redactions = stage(
        keyed_docs.selectExpr("text_hash", f"explode({extract_terms(text)}) AS term")
        .join(broadcast_if_small(terms, "96 + octet_length(term)"), "term")
        .groupBy("text_hash")
        .agg(*named(kinds="map_from_entries(collect_set(struct(term, kind)))")),
        "treatments",
    )
    redactions = broadcast_if_small(redactions, "64 + 4 * octet_length(string(kinds))")

    term_span = span("kinds[lower(found.value)]", len(ENTITY_TYPES))
    term_spans = (
        f"transform({find_match_spans('original', TERM_PATTERN)}, found -> {term_span})"
    )
    term_spans = f"if(isnull(kinds), array(), filter({term_spans}, span -> isnotnull(span.kind)))"
    sanitised = f"if(size(spans) = 0, document.text, {_replace_spans('original', 'spans', settings)})"
    result = let(
        struct(spans="spans", sanitised=sanitised),
        original=text,
        spans=f"sort_array(concat({find_entity_spans('original')}, {term_spans}))",
    )
    return keyed_docs.join(redactions, "text_hash", "left").selectExpr(
        "document", expand_struct(result)
    )


def _replace_spans(text: Sql, spans: Sql, settings: DisclosureSettings) -> Sql:
    """Replace the sorted `spans` in the column or variable named by `text`, merging overlaps."""
    replacement = f"""CASE
        WHEN place = size(firsts) THEN ''
        WHEN firsts[place].kind = '{GENERALISED}' AND firsts[place].stop = stretches[place].stop
            THEN {settings.generalised(slice_code_points("points", "gap.stop", "firsts[place].stop"))}
        WHEN firsts[place].kind = '{GENERALISED}' THEN '[{REMOVED.upper()}]'
        ELSE concat('[', upper(firsts[place].kind), ']') END"""
    segment = f"concat_ws('', {slice_code_points('points', 'gap.start', 'gap.stop')}, {replacement})"
    gaps = gaps_between("stretches", f"length({text})")
    return let(
        f"concat_ws('', transform({gaps}, (gap, place) -> {segment}))",
        points=to_code_points(text),
        stretches=merge_spans(spans),
        stops=f"sort_array({spans}.stop)",
        firsts=f"filter({spans}, (span, i) -> if(i = 0, true, span.start >= stops[i - 1]))",
    )
