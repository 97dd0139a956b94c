"""Term extraction and chi-squared feature selection for text classification."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventfeat.functions import Sql, array, is_in, literal, named
from eventfeat.llm.common.text import let, find_matches

# Match words and runs of punctuation. Long words also yield prefix stems to match inflected forms.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
STEM_LENGTHS = (4, 6)
MAX_TERM_LENGTH = 40

# Larger datasets have more rare terms that correlate with a category by chance, so a term's
# chi-squared statistic must be at least MIN_TERM_SCORE * ln(row count).
MIN_TERM_SCORE = 2.5

_TERMS_PER_MAP = 8


def extract_terms(text: Sql) -> Sql:
    """Extract distinct lowercase terms. A trailing space distinguishes stems from words."""
    stems = [
        f"transform(filter(words, it -> length(it) > {size}), it -> left(it, {size}) || ' ')"
        for size in STEM_LENGTHS
    ]
    words = f"array_distinct({find_matches(f'lower({text})', TERM_PATTERN)})"
    return let(
        f"concat(words, array_distinct(concat({', '.join(stems)})))", words=words
    )


def select_discriminative_terms(
    examples: DataFrame, labels: Sequence[str], holdout_folds: Iterable[int], most: int
) -> dict[tuple[str, int], list[str]]:
    """Select up to `most` terms associated with the positive class per label and holdout `fold`.

    Terms are ranked by chi-squared score on the remaining folds. A single aggregation covers all
    labels and folds.
    """
    label_folds = list(product(labels, holdout_folds))
    count_exprs = {}
    scores = []
    for i, (label, fold) in enumerate(label_folds):
        count_exprs[f"docs_{i}"] = f"count_if(fold != {fold} AND isnotnull({label}))"
        count_exprs[f"hits_{i}"] = f"count_if(fold != {fold} AND {label} = 1)"
    totals = examples.agg(*named(count_exprs)).first()
    for i in range(len(label_folds)):
        docs, positives = f"docs_{i}", f"hits_{i}"
        num_docs = max(totals[docs], 1)
        base_rate = literal(totals[positives] / num_docs)
        residual = (
            f"if({positives} > 1, greatest({positives} - {docs} * {base_rate}, 0), 0)"
        )
        variance = (
            f"{docs} * {base_rate} * (1 - {base_rate}) * (1 - {docs} / {num_docs})"
        )
        scores.append(f"try_divide(pow({residual}, 2), {variance} * ln({num_docs}))")

    rank_expr = "row_number() OVER (PARTITION BY number ORDER BY evidence DESC, term)"
    top_terms = (
        examples.selectExpr("fold", *labels, "explode(terms) AS term")
        .groupBy("term")
        .agg(*named(count_exprs))
        .selectExpr("term", f"posexplode({array(scores)}) AS (number, evidence)")
        .filter(f"evidence >= {MIN_TERM_SCORE} AND length(term) <= {MAX_TERM_LENGTH}")
        .selectExpr("number", "term", f"{rank_expr} AS place")
        .filter(f"place <= {most}")
    )
    selected_terms = defaultdict(list)
    for i, term, _ in sorted(top_terms.collect()):
        selected_terms[label_folds[i]].append(term)
    return selected_terms


def find_term_indices(
    term_lists: pa.Array, vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each in-vocabulary term."""
    vocab_indices = pc.index_in(term_lists.flatten(), pa.array(vocabulary, pa.string()))
    row_indices = term_lists.value_parent_indices().filter(vocab_indices.is_valid())
    return row_indices.to_numpy(), vocab_indices.drop_null().to_numpy()


def filter_to_vocabulary(terms: Sql, vocabulary: Iterable[str]) -> Sql:
    """Remove out-of-vocabulary terms from an array."""
    return f"filter({terms}, term -> {is_in('term', sorted(set(vocabulary)))})"


def sum_term_weights(terms: Sql, weights: Mapping[str, float]) -> Sql:
    """Sum the weights of an array of terms, treating unknown terms as 0.

    Spark map lookups are linear scans, so the weights are hash-bucketed into many small maps.
    """
    buckets = [[] for _ in range(len(weights) // _TERMS_PER_MAP + 1)]
    for term, weight in weights.items():
        buckets[zlib.crc32(term.encode()) % len(buckets)] += [
            literal(term),
            literal(weight),
        ]
    maps = array(f"map({', '.join(entries)})" for entries in buckets)
    weight = f"CAST({maps} AS array<map<string, double>>)[int(crc32(term) % {len(buckets)})][term]"
    return f"aggregate({terms}, 0D, (total, term) -> total + coalesce({weight}, 0))"
