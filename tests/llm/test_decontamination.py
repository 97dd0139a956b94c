import re

import numpy as np
import pyarrow as pa
import pytest

from eventfeat.llm.decontamination.overlap import (
    MAX_INDEX_BYTES,
    drop_contaminated,
    find_overlap,
)
from eventfeat.llm.decontamination.wu_manber import WuManber
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_multiset,
    documents,
    random_text,
    table,
)

BENCHMARK_ITEM = random_text(30, "item")
BENCHMARK_ITEMS = [
    (10, BENCHMARK_ITEM),
    (9, f"{random_text(5, 9)} {BENCHMARK_ITEM}"),
    (9, BENCHMARK_ITEM),
    (2, "Comes, TWICE!"),
    (None, "negative"),
    (3, "id but two"),
    (4, "été"),
    (5, "?!"),
    (6, None),
]
ROWS = [
    (1, f"{random_text(7, 1)}\n{BENCHMARK_ITEM.upper().replace(' ', '_, ')}."),
    (2, " ".join(BENCHMARK_ITEM.split()[3:12])),
    (3, " ".join(BENCHMARK_ITEM.split()[12:22])),
    (4, f"{random_text(400_000, 'long')} {BENCHMARK_ITEM}"),
    *EDGE_CASE_ROWS,
]


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_decontamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = normalized_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in rows:
        words = normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids.update(item_ids - {None})
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_ids)
        )


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize(("length", "alphabet"), [(1, 200), (2, 20), (4, 5), (10, 2)])
def test_wu_manber_finds_all_occurrences(length, alphabet):
    rng = np.random.default_rng(0)
    words = rng.integers(alphabet, size=5000)
    patterns = np.unique(rng.integers(alphabet, size=(12, length)), axis=0)
    windows = np.lib.stride_tricks.sliding_window_view(words, length)
    expected = sorted(zip(*np.nonzero((windows[:, None] == patterns).all(axis=2))))
    assert expected and sorted(zip(*WuManber(patterns).find(words))) == expected


@pytest.mark.parametrize("max_index_bytes", [MAX_INDEX_BYTES, 250])
def test_overlap_matches_brute_force_with_single_or_sharded_index(
    spark, max_index_bytes
):
    overlap_df = find_overlap(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), 10, max_index_bytes
    )
    assert to_multiset(overlap_df) == to_multiset(
        reference_decontamination(ROWS, BENCHMARK_ITEMS)
    )


def test_drops_only_contaminated_rows_in_a_single_pass(spark, capsys):
    docs = documents(spark, ROWS[:3] + EDGE_CASE_ROWS)
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS[:1]))
    assert to_multiset(clean_df) == to_multiset(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 3)")
    )
    assert to_multiset(drop_contaminated(docs, benchmark(spark, []))) == to_multiset(
        docs
    )
    clean_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
