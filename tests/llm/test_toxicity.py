import numpy as np
import pyarrow as pa
import pytest

from eventfeat.llm import jobs
from eventfeat.llm.toxicity.chain import ChainSettings, ChainLink, fit_chain
from eventfeat.llm.toxicity.logistic import fit_logistic
from eventfeat.llm.toxicity.terms import (
    filter_to_vocabulary,
    sum_term_weights,
    select_discriminative_terms,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, random_text, table

SETTINGS = ChainSettings(folds=2)

# Synthetic data: nonsense words are placeholders for insults and threats.
SYNTHETIC_DOCUMENTS = [
    (
        n,
        f"{random_text(20, n)} {'Grumblewort!' * (n % 4 == 0)} {'zapzap' * (n % 5 == 0)}",
    )
    for n in range(200)
]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), insult=pa.bool_(), abuse=pa.int32())


@pytest.fixture(scope="module")
def planted_labels(spark):
    rows = [(n, n % 4 == 0, int(n % 4 == 0 or n % 5 == 0)) for n in range(200)]
    return labels(
        spark, [*rows, rows[0], (None, True, 1), (900, None, 0), (901, False, None)]
    )


def test_holdout_recall_and_precision_on_corpus(spark, corpus_dir):
    larger_dir = corpus_dir.removesuffix("sf0.01") + "sf0.1"
    docs_df, labels_df = (
        jobs.read_corpus_table(t, spark, larger_dir) for t in ("documents", "labels")
    )
    chain = fit_chain(docs_df, labels_df.filter("doc_id % 4 != 0"), ["toxic"])
    holdout_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    confusion_matrix = to_multiset(
        chain.predict(docs_df).join(holdout_df, "doc_id").select("truth", "toxic")
    )
    tp = confusion_matrix[True, True]
    fn = confusion_matrix[True, False]
    fp = confusion_matrix[False, True]
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.95


def test_job_flags_toxic_documents(spark, corpus_dir, corpus_texts):
    predictions = dict(
        jobs.toxicity_scores(spark, corpus_dir).select("doc_id", "toxic").collect()
    )
    label_rows = jobs.read_corpus_table("labels", spark, corpus_dir).collect()
    assert predictions.keys() == corpus_texts.keys()
    assert sum(predictions[row.doc_id] == row.toxic for row in label_rows) > 0.97 * len(
        label_rows
    )


def test_chain_uses_earlier_predictions_and_handles_edge_cases(
    spark, planted_labels, capsys
):
    docs_df = documents(spark, SYNTHETIC_DOCUMENTS + EDGE_CASE_ROWS)
    chain = fit_chain(docs_df, planted_labels, ["insult", "abuse"], SETTINGS)
    assert chain.links[1].weights[2] > 0

    rows = [
        (1, "such GRUMBLEWORT!"),
        (2, f"{'calm ' * 100_000}zapzap"),
        *EDGE_CASE_ROWS,
    ]
    predictions_df = chain.predict(documents(spark, rows)).select(
        "doc_id", "insult", "abuse"
    )
    expected_negatives = [(doc_id, False, False) for doc_id, _ in EDGE_CASE_ROWS]
    assert to_multiset(predictions_df) == to_multiset(
        [(1, True, True), (2, False, True), *expected_negatives]
    )
    predictions_df.filter("abuse").explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and plan.count("regexp_extract_all") == 1


def test_term_filtering_and_weighting_handle_special_characters(spark):
    special_terms = [
        "'",
        "\\",
        "\\'",
        '"',
        "${#}",
        "--",
        "/*",
        "%",
        "\\%",
        "\x00",
        "é ",
        "😀",
        "?",
        ";",
    ]
    weights = {
        term: n / 4 - 3
        for n, term in enumerate([*special_terms, *random_text(300, 0).split()])
    }
    term_lists = [[term] for term in weights] + [[], ["unknown"], [*weights, "unknown"]]
    df = table(spark, [(terms,) for terms in term_lists], terms=pa.list_(pa.string()))
    actual_df = df.selectExpr(
        filter_to_vocabulary("terms", weights),
        sum_term_weights("terms", weights),
        sum_term_weights("terms", {}),
    )
    expected_terms = [
        [term for term in terms if term in weights] for terms in term_lists
    ]
    assert to_multiset(actual_df) == to_multiset(
        (terms, sum(map(weights.get, terms)), 0) for terms in expected_terms
    )


def test_chain_trains_on_out_of_fold_predictions_of_bounded_sample(
    spark, planted_labels, monkeypatch
):
    captured_dfs = []

    def fake_fit_links(examples, position, vocabularies, penalty):
        """Return stub models where only the one that holds out fold 0 predicts positive."""
        captured_dfs.append(examples)
        return {
            fold: ChainLink([1000.0 if fold == 0 else -1000.0]) for fold in vocabularies
        }

    monkeypatch.setattr("eventfeat.llm.toxicity.chain._fit_links", fake_fit_links)
    settings = ChainSettings(folds=2, max_labelled_rows=50)
    fit_chain(
        documents(spark, SYNTHETIC_DOCUMENTS),
        planted_labels,
        ["insult", "abuse"],
        settings,
    )
    oof_predictions = to_multiset(captured_dfs[-1].select("fold", "probability_0"))
    assert (
        set(oof_predictions) == {(0, 1.0), (1, 0.0)}
        and 45 < oof_predictions.total() <= 50
    )


def test_term_selection_excludes_held_out_fold(spark):
    terms_expr = (
        "array('common', if(id < 20, concat('rare', id % 2), 'other')) AS terms"
    )
    examples_df = spark.range(200).selectExpr(
        "id % 2 AS fold", "int(id < 20) AS rude", terms_expr
    )
    vocabularies = select_discriminative_terms(
        examples_df, ["rude"], [-1, 0, 1], most=9
    )
    assert list(vocabularies.values()) == [["rare0", "rare1"], ["rare1"], ["rare0"]]


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.exponential(size=(300, 20)) * (rng.random((300, 20)) < 0.2)
    features[:, 0] = 1
    labels = (features[:, 1] > features[:, 2]).astype(int)
    nonzero_indices = np.nonzero(features)
    weights = fit_logistic(
        *nonzero_indices, features[nonzero_indices], labels, penalty=0.1
    )
    gradient = features.T @ (1 / (1 + np.exp(-features @ weights)) - labels)
    gradient[1:] += 0.1 * weights[1:]
    assert np.abs(gradient).max() < 1e-3 and weights[1] > 1 > -1 > weights[2]


def test_chain_handles_uninformative_labels(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    constant_chain = fit_chain(
        docs_df, labels(spark, [(1, None, 1), (2, None, 1)]), ["insult", "abuse"]
    )
    assert sorted(constant_chain.predict(docs_df).collect()) == [
        (n, False, 0, True, 1) for n in (1, 2)
    ]
    balanced_chain = fit_chain(
        docs_df, labels(spark, [(1, True, 1), (2, False, 1)]), ["insult"]
    )
    assert sorted(balanced_chain.predict(docs_df).collect()) == [
        (1, False, 0.5),
        (2, False, 0.5),
    ]
