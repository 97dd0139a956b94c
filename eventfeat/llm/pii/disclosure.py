"""Measure how much each corpus term discloses about the protected entities it co-occurs with.

An entity e has information content IC(e) = -log p(e). A term t reveals the pointwise mutual
information PMI(e; t) = log(p(e | t) / p(e)). Its disclosure score is PMI / IC: 1 for a term that
occurs only with the entity, 0 for an independent one. Probabilities are relative document
frequencies. See Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and
Sanitization" (2016).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventfeat.functions import Sql, literal, named, struct
from eventfeat.llm.common.staging import broadcast_if_small, stage
from eventfeat.llm.common.text import (
    TEXT,
    to_code_points,
    slice_code_points,
    expand_struct,
    gaps_between,
    let,
    find_matches,
    merge_spans,
)
from eventfeat.llm.pii.entities import find_entity_spans

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{TERM_CHARACTER}+"


@dataclass(frozen=True)
class DisclosureSettings:
    """Settings for detecting and generalising terms that disclose an entity.

    Attributes:
        threshold: The minimum disclosure score at which a term is sanitised.
        min_contexts: The minimum number of distinct texts that contain both the entity and the
            term outside that entity's mentions. Lower support is not evidence: any rare word
            co-occurs with something, and duplicate texts only repeat that co-occurrence.
        stem_length: A term is generalised to a prefix of this length plus `*`, like a postcode.
    """

    threshold: float = 0.9
    min_contexts: int = 3
    stem_length: int = 3

    def generalised(self, term: Sql) -> Sql:
        """Return the generalised form of a term, or null if it is too short to generalise."""
        length = self.stem_length
        return (
            f"if(length({term}) > {length}, concat(left({term}, {length}), '*'), NULL)"
        )


def extract_terms(text: Sql) -> Sql:
    """Return the distinct lowercased terms in a text."""
    return f"array_distinct(transform({find_matches(text, TERM_PATTERN)}, term -> lower(term)))"


def revealing_terms(
    docs: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Return each `term` that meets the threshold for any entity, with its maximum `disclosure`.

    Co-occurrence is measured per document, regardless of the distance between term and entity.
    `generalise` is true if the term's generalised form, scored the same way, is below the
    threshold. Otherwise the term must be removed. The result does not include the entities.
    """
    texts = docs.selectExpr(f"{TEXT} AS text")
    doc_frequencies = stage(
        texts.selectExpr(
            f"explode({_extract_terms_and_generalisations('text', settings)}) AS term"
        )
        .groupBy("term")
        .agg(*named(docs="count(*)"))
        .filter(f"docs >= {settings.min_contexts}"),
        "term_counts",
    )
    entity_texts = stage(_texts_with_entities(texts), "texts_with_entities")
    mentions = stage(
        _get_entity_mentions(entity_texts, docs.count() or 1, settings), "mentions"
    )
    disclosure = "try_divide(ln(together / docs / share), -ln(share))"
    unsafe_terms = stage(
        _count_cooccurrences(entity_texts, mentions, doc_frequencies, settings)
        .groupBy("term")
        .agg(*named(disclosure=f"max({disclosure})"))
        .filter(f"disclosure >= {literal(settings.threshold)}"),
        "revealing_terms",
    )

    unsafe_forms = unsafe_terms.selectExpr("term AS general_form", "true AS is_unsafe")
    return (
        unsafe_terms.filter("NOT endswith(term, '*')")
        .selectExpr(
            "*", f"coalesce({settings.generalised('term')}, term) AS general_form"
        )
        .join(unsafe_forms, "general_form", "left")
        .selectExpr("term", "disclosure", "isnull(is_unsafe) AS generalise")
    )


def _texts_with_entities(texts: DataFrame) -> DataFrame:
    """Return each distinct `text` containing an entity, with its `digest`, `spans` and `copies`."""
    return (
        texts.selectExpr("text", expand_struct(struct(spans=find_entity_spans("text"))))
        .filter("size(spans) > 0")
        .selectExpr("*", "unhex(sha2(text, 256)) AS digest")
        .groupBy("digest")
        .agg(*named(text="first(text)", spans="first(spans)", copies="count(*)"))
    )


def _get_entity_mentions(
    entity_texts: DataFrame, num_docs: int, settings: DisclosureSettings
) -> DataFrame:
    """Return one row per text and `entity`, limited to entities that a term could disclose.

    `share` is the fraction of documents that mention the entity. A term with a document frequency
    above `max_docs` cannot reach the threshold, even if it appears in all the entity's documents.
    """
    mentions = entity_texts.selectExpr(
        "digest", "copies", "explode(array_distinct(spans.entity)) AS entity"
    )
    # Add 1 so rounding error cannot exclude a term that is exactly at the threshold.
    max_docs = f"{num_docs} * pow(share, {literal(settings.threshold)}) + 1"
    # An entity present in every document has zero information content and cannot be disclosed.
    entities = stage(
        mentions.groupBy("entity")
        .agg(*named(share=f"sum(copies) / {num_docs}", texts="count(*)"))
        .filter(f"texts >= {settings.min_contexts} AND share < 1")
        .selectExpr("entity", "share", f"{max_docs} AS max_docs"),
        "entities",
    )
    return mentions.join(broadcast_if_small(entities), "entity")


def _count_cooccurrences(
    entity_texts: DataFrame,
    mentions: DataFrame,
    doc_frequencies: DataFrame,
    settings: DisclosureSettings,
) -> DataFrame:
    """Count documents (`together`) for each `entity` and `term` pair with sufficient support.

    Terms too frequent to disclose any entity in a text are pruned before pairs are generated.
    """
    bounds = stage(
        mentions.groupBy("digest").agg(*named(bound="max(max_docs)")), "text_bounds"
    )
    texts = entity_texts.join(broadcast_if_small(bounds, "96"), "digest")
    entity_only_terms = stage(_spellings(texts, settings), "spellings")
    terms = _extract_terms_and_generalisations("text", settings)
    candidates = stage(
        texts.selectExpr("digest", "bound", f"explode({terms}) AS term")
        .join(broadcast_if_small(doc_frequencies, "64 + octet_length(term)"), "term")
        .filter("docs <= bound")
        .join(
            broadcast_if_small(entity_only_terms, "128 + octet_length(term)"),
            ["digest", "term"],
            "left",
        )
        .drop("bound"),
        "candidate_terms",
    )
    return (
        candidates.join(mentions, "digest")
        .filter("docs <= max_docs")
        .groupBy("entity", "share", "term", "docs")
        .agg(
            *named(
                together="sum(copies)",
                contexts="count_if(part_of IS DISTINCT FROM entity)",
            )
        )
        .filter(f"contexts >= {settings.min_contexts}")
    )


def _spellings(texts: DataFrame, settings: DisclosureSettings) -> DataFrame:
    """Return each text's terms found only inside one entity (`part_of`), e.g. an e-mail's `com`."""
    span_terms = _extract_terms_and_generalisations(
        slice_code_points("points", "span.start", "span.stop"), settings
    )
    gaps = gaps_between("stretches", "length(text)")
    context_text = f"concat_ws(' ', transform({gaps}, gap -> {slice_code_points('points', 'gap.start', 'gap.stop')}))"
    shared_terms = f"array_intersect({_extract_terms_and_generalisations(context_text, settings)}, flatten(inside.terms))"
    occurrences = let(
        f"array_append(inside, {struct(entity='bigint(NULL)', terms=shared_terms)})",
        points=to_code_points("text"),
        stretches=merge_spans("spans"),
        inside=f"transform(spans, span -> {struct(entity='span.entity', terms=span_terms)})",
    )
    in_one_entity = "every(isnotnull(entity)) AND min(entity) = max(entity)"
    return (
        texts.selectExpr("digest", f"inline({occurrences})")
        .selectExpr("digest", "entity", "explode(terms) AS term")
        .groupBy("digest", "term")
        .agg(*named(part_of=f"if({in_one_entity}, min(entity), NULL)"))
        .filter("isnotnull(part_of)")
    )


def _extract_terms_and_generalisations(text: Sql, settings: DisclosureSettings) -> Sql:
    """Return the distinct terms in a text together with their generalised forms."""
    generalised_terms = (
        f"transform(_own, term -> coalesce({settings.generalised('term')}, term))"
    )
    return let(f"array_union(_own, {generalised_terms})", _own=extract_terms(text))
