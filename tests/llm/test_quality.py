from collections import Counter

import pytest

from eventfeat.llm import jobs, quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    words_of,
)

VALID_TEXT = random_text(120, "sound")
LINES = [random_text(12, line) for line in range(10)]

FAILING_TEXTS = {
    "few_words": random_text(49, 1),
    "repeated_phrases": f"{VALID_TEXT} {VALID_TEXT}",
    "many_symbols": VALID_TEXT.replace(" ", " | ", 20),
    "shouting": VALID_TEXT.upper(),
    "few_letters": VALID_TEXT.replace(" ", "12345 "),
    "odd_word_length": " ".join(word * 5 for word in VALID_TEXT.split()),
    "duplicate_lines": "\nnext page\n".join(LINES),
    "bullet_list": "\n".join(f" - {line}" for line in LINES),
    "teasers": "...\n".join(LINES),
}


def reference_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


@pytest.fixture(scope="module")
def examples(spark):
    return documents(
        spark,
        enumerate([*FAILING_TEXTS.values(), VALID_TEXT, random_text(50, 1), None]),
    )


def test_quality_metrics_match_reference(spark):
    rows = [
        (n, random_text(n, n, vocabulary=3).replace("a ", "a\n")) for n in range(40)
    ]
    rows += [
        (40, random_text(200_000, "long", 90)),
        (41, "a\r\na\n \n \na\r\n<#>"),
        *EDGE_CASE_ROWS,
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, rows))
    assert to_multiset(metrics_df.select(metrics_df.columns[:6])) == to_multiset(
        (key, *reference_quality_metrics(t)) for key, t in rows
    )


def test_each_rule_sets_its_own_failure_bit(examples):
    metrics_df = quality.compute_quality_metrics(examples).orderBy("doc_id")
    expected = [
        *(quality.RULE_BITS[name] for name in FAILING_TEXTS),
        0,
        0,
        quality.RULE_BITS["few_words"],
    ]
    assert [row.failure_bits for row in metrics_df.collect()] == expected
    assert list(FAILING_TEXTS) == list(quality.RULES)


def test_policies_and_ablations_require_only_saved_metrics(spark, examples, tmp_path):
    quality.apply_policy(quality.compute_quality_metrics(examples)).write.parquet(
        str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert (
        quality.apply_policy(metrics_df, quality.BASE_POLICY).filter("kept").count()
        == 9
    )

    records = metrics_df.collect()
    ablations = quality.compute_ablations(metrics_df).collect()
    assert len(ablations) == len(quality.POLICIES) * len(quality.RULES)
    for row in ablations:
        rules = set(quality.POLICIES[row.policy_version - 1].rules)
        mask = quality.Policy(0, rules ^ {row.rule}).mask
        word_counts = [
            record.n_words for record in records if not record.failure_bits & mask
        ]
        assert row.in_policy == (row.rule in rules)
        assert (row.kept_docs_if_switched, row.kept_words_if_switched) == (
            len(word_counts),
            sum(word_counts),
        )


def test_drop_rejected_leaves_retained_rows_unchanged(examples):
    assert to_multiset(quality.drop_rejected(examples)) == to_multiset(
        examples.filter("doc_id IN (6, 9, 10)")
    )


def test_default_policy_agrees_with_labels(spark, corpus_dir):
    labels_df = jobs.read_corpus_table("labels", spark, corpus_dir)
    joined_df = (
        jobs.quality_rules(spark, corpus_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    outcomes_df = joined_df.selectExpr("quality", "int(kept) AS kept")
    retention_rates = dict(outcomes_df.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
