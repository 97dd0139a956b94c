from collections import Counter

import pytest

from eventfeat.llm.substring_dedup import buckets, edges
from eventfeat.llm.substring_dedup.unitigs import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    words_of,
)


def reference_substring_dedup(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(words_of(text)))
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), " ".join(retained_words)


def assert_matches_reference(spark, rows, window):
    actual_df = remove_repeated_passages(
        documents(spark, rows), window, bucket_bytes=20_000
    )
    assert to_multiset(actual_df.drop("removed")) == to_multiset(
        reference_substring_dedup(rows, window)
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (4, 8), (12, 2)])
def test_handles_graph_with_branches_and_cycles(spark, window, vocabulary):
    rows = [(n, random_text(n, n, vocabulary)) for n in range(60)]
    assert_matches_reference(spark, [*rows, *EDGE_CASE_ROWS], window)


def test_label_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(edges, "LABEL_BITS", 8)
    assert_matches_reference(
        spark, [(n, random_text(50, n, 9)) for n in range(40)], window=4
    )


def test_handles_bucket_count_above_single_shuffle_limit(spark, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_ROWS_PER_PACK", 3)
    assert_matches_reference(
        spark, [(n, random_text(500, n, 14)) for n in range(60)], window=4
    )


def test_handles_long_texts_and_high_frequency_passage(spark):
    hot_passage = random_text(60, "hot")
    long_text = random_text(100_000, "long")
    rows = [
        (
            n,
            f"{random_text(20, n)}\n{hot_passage if n % 3 == 0 else ''}\t{random_text(9, -n)}",
        )
        for n in range(300)
    ]
    rows += [
        (300, f"{long_text} {hot_passage} end"),
        (301, long_text[:200_000]),
        (302, "la " * 5000 + "end"),
    ]
    rows += [(None, f"{random_text(40, 'anonymous')} {suffix}") for suffix in "ab"]
    assert_matches_reference(spark, rows, window=35)


def test_keeps_passages_shorter_than_window_and_reports_removed_spans(spark):
    short_passage = random_text(34, "short")
    long_passage = random_text(35, "long")
    rows = [
        (1, f"a {short_passage} b {long_passage} c"),
        (2, f"{long_passage}\n\n{short_passage}"),
    ]
    actual_df = remove_repeated_passages(documents(spark, rows)).orderBy("doc_id")
    assert [(row.removed, row.text) for row in actual_df.collect()] == [
        ([(36, 71)], f"a {short_passage} b c"),
        ([(0, 35)], short_passage),
    ]
