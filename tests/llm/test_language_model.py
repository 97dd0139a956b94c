import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from eventfeat.llm import jobs
from eventfeat.llm.language_model import vocabulary
from eventfeat.llm.language_model.hmm import (
    PSEUDO_COUNT,
    SYMBOL_TYPE,
    HiddenMarkovModel,
)
from eventfeat.llm.language_model.scoring import HmmSettings, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    random_text,
    table,
    words_of,
)

MODEL = HiddenMarkovModel(
    initial=np.array([0.3, 0.7]),
    transitions=np.array([[0.9, 0.1], [0.4, 0.6]]),
    emissions=np.array([[0.5, 0.1], [0.2, 0.1], [0.3, 0.8]]),
)
SEQUENCES = [[2], [0, 1, 2, 2, 0], [1, 1], [2, 0, 0, 2, 1], [0, 2, 1]]
PACKED_SEQUENCES = [np.array(symbols, SYMBOL_TYPE).tobytes() for symbols in SEQUENCES]


def path_probabilities(symbols):
    return {
        path: MODEL.initial[path[0]]
        * math.prod(MODEL.transitions[transition] for transition in pairwise(path))
        * math.prod(MODEL.emissions[emission] for emission in zip(symbols, path))
        for path in product(range(MODEL.states), repeat=len(symbols))
    }


def reference_unigram_scores(rows):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 10 == 0

    docs = [
        (doc_id, is_held_out(doc_id), [*words_of(ascii_lower(text)), ""])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    for doc_id, held_out, tokens in docs:
        score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def assert_unigram_scores(scored, rows):
    for row, expected in zip(
        sorted(scored, key=lambda row: repr(row[:4])),
        sorted(reference_unigram_scores(rows), key=lambda row: repr(row[:4])),
        strict=True,
    ):
        assert row[:5] == expected[:5] and row.base_score == pytest.approx(
            expected[5], rel=1e-9
        )
        assert -math.inf < row.score < 0


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(path_probabilities(symbols).values())) for symbols in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(pa.array(PACKED_SEQUENCES)) == pytest.approx(
        expected, rel=1e-12
    )


def test_baum_welch_iteration_matches_brute_force_expected_counts(spark):
    initial_counts, transition_counts, emission_counts = (
        np.full(shape, PSEUDO_COUNT) for shape in (2, (2, 2), (3, 2))
    )
    for symbols in SEQUENCES:
        paths = path_probabilities(symbols)
        for path, probability in paths.items():
            posterior = probability / sum(paths.values())
            initial_counts[path[0]] += posterior
            for transition in pairwise(path):
                transition_counts[transition] += posterior
            for emission in zip(symbols, path):
                emission_counts[emission] += posterior
    model = MODEL.reestimated(
        table(spark, [(row,) for row in PACKED_SEQUENCES], symbols=pa.binary())
    )
    assert model.initial == pytest.approx(
        initial_counts / initial_counts.sum(), rel=1e-5
    )
    assert model.transitions == pytest.approx(
        transition_counts / transition_counts.sum(axis=1)[:, None], rel=1e-5
    )
    assert model.emissions == pytest.approx(
        emission_counts / emission_counts.sum(axis=0), rel=1e-5
    )


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, corpus_texts
):
    scored = jobs.language_model_scores(spark, corpus_dir).collect()
    assert_unigram_scores(scored, corpus_texts.items())
    held_out = [row for row in scored if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2


def test_scores_edge_case_rows_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(vocabulary, "MAX_COMMON_TOKENS", 5)
    rows = [(n, random_text(n, n, 50)) for n in range(40)]
    rows += [(40, random_text(30_000, "long")), (41, "x" * 99), *EDGE_CASE_ROWS]
    scored = score_documents(documents(spark, rows), settings=HmmSettings(iterations=1))
    assert_unigram_scores(scored.collect(), rows)


def test_single_state_hmm_reduces_to_unigram_model(spark):
    docs = documents(spark, [(1, "a b a"), (2, "b unknown")])
    scored = score_documents(docs, "doc_id = 2", HmmSettings(states=1, iterations=1))
    smoothed_total = 4 + 0.1 * (vocabulary.OWN_SYMBOLS + vocabulary.SHARED_SYMBOLS)
    expected = math.log10(1.1 * 0.1 * 1.1 / smoothed_total**3)
    assert scored.filter("held_out").first().score == pytest.approx(expected)


def test_all_tokens_are_unknown_without_training_rows(spark):
    docs = documents(spark, [(1, "a b")])
    [row] = score_documents(docs, "true", HmmSettings(iterations=1)).collect()
    assert row[:6] == pytest.approx((1, True, 3, 0, 0, 0)) and -math.inf < row.score < 0
