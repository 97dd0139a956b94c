"""Tests for PII sanitisation. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

import pytest

from eventfeat.llm import jobs
from eventfeat.llm.common import staging
from eventfeat.llm.pii.disclosure import DisclosureSettings, revealing_terms
from eventfeat.llm.pii.sanitise import sanitise, sanitise_in_place
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, random_text

CARD = "4111 1111 1111 1111"
EMAIL = "jo.doe@mail.example.com"
NO_TERMS_SETTINGS = DisclosureSettings(min_contexts=10**9)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_disclosure_corpus():
    """Build rows where two names co-occur with an email; one shares a prefix with a common word."""
    rows = [(n, f"the market {random_text(30, n, 200)}") for n in range(200)]
    rows += [
        (200 + n, f"{random_text(9, n, 200)} the Marlowe Qwyx {EMAIL}")
        for n in range(8)
    ]
    rows += [
        (300 + n, f"Copied Zebedee 10.0.0.1 {random_text(30, 0, 200)}")
        for n in range(5)
    ]
    return [*rows, (400, "Ask marlowe, or QWYX, at the market.")]


def test_pii_spans_match_reference_on_corpus(spark, corpus_dir, corpus_texts):
    rows = jobs.pii_sanitisation(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus_texts)
    for row in rows:
        spans = reference_pii_spans(corpus_texts[row.doc_id])
        span_strings = [f"{kind}:{start}:{stop}" for kind, start, stop in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(",")) and (
            span_strings or not row.spans
        )


def test_pii_spans_match_reference_on_fuzzed_text(spark):
    rng = random.Random(0)
    fragments = [
        CARD,
        EMAIL,
        "1.2.3.4",
        "256",
        "007",
        "+1 (555) 010-0199",
        "a@b.c",
        *"😀é@.+-_ 1\n",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=12))) for n in range(500)
    ] + EDGE_CASE_ROWS
    actual_df = sanitise(documents(spark, rows), NO_TERMS_SETTINGS).select(
        "doc_id", "spans"
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, reference_pii_spans(text)) for doc_id, text in rows
    )


def test_sanitise_in_place_redacts_short_and_long_texts(spark):
    cases = {
        f"😀 {EMAIL}\ufeff, {CARD}.": "😀 [EMAIL]\ufeff, [CARD].",
        "me@10.0.0.1 or +1 555.010.0.199": "[EMAIL] or [PHONE]",
        "1.2.3.4, " * 20_000: "[IP], " * 20_000,
        "1" * 300_000 + " a" + ".a" * 100_000 + "@": None,
        "x@y" + ".z" * 100_000: "[EMAIL]",
    }
    docs_df = documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS])
    expected = [
        *enumerate(after or before for before, after in cases.items()),
        *EDGE_CASE_ROWS,
    ]
    assert to_multiset(sanitise_in_place(docs_df, NO_TERMS_SETTINGS)) == to_multiset(
        documents(spark, expected)
    )


def test_disclosure_is_fraction_of_entity_information_content(spark):
    terms = (
        revealing_terms(documents(spark, make_disclosure_corpus()))
        .orderBy("term")
        .collect()
    )
    # Of 214 documents, nine contain each name and eight of those also contain the email.
    disclosure = pytest.approx(0.96416, abs=1e-5)
    assert terms == [("marlowe", disclosure, True), ("qwyx", disclosure, False)]


@pytest.mark.parametrize("broadcast_bytes", [staging.MAX_BROADCAST_BYTES, 0])
def test_revealing_terms_are_redacted_even_when_entity_is_absent(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = make_disclosure_corpus()
    results = {row.doc_id: row for row in sanitise(documents(spark, rows)).collect()}
    assert results[400].text == "Ask mar*, or [REMOVED], at the market."
    assert results[400].spans == [("generalised", 4, 11), ("removed", 16, 20)]
    assert results[200].text.endswith(" the Mar* [REMOVED] [EMAIL]")
    assert results[300].text.startswith("Copied Zebedee [IP] ")
    assert all(results[doc_id].text == text for doc_id, text in rows[:200])


def test_disclosure_ignores_distance_between_term_and_entity(spark):
    rows = [(n, random_text(100, n, 50)) for n in range(100)]
    rows += [
        (100 + n, f"Dear Qwyx, {random_text(500, n, 50)} Zebedee {EMAIL}")
        for n in range(3)
    ]
    rows += [
        (100 + n, f"Dear Qwyx Zebedee, {random_text(500, n, 50)} {EMAIL}")
        for n in range(3, 10)
    ]
    terms = (
        revealing_terms(documents(spark, rows)).select("term", "disclosure").collect()
    )
    assert dict(terms) == pytest.approx({"dear": 1, "qwyx": 1, "zebedee": 1})


def test_disclosure_counts_duplicates_and_full_texts_at_threshold_boundary(spark):
    texts = [f"Doe Ada Bob {random_text(100, n, 50)} {EMAIL}" for n in (0, 0, 0, 1, 2)]
    texts += [
        f"Ada Bob {random_text(100, n, 50)} {EMAIL}, {EMAIL.upper()}"
        for n in range(3, 8)
    ]
    texts += ["Ada Bob"] * 3 + ["Bob"] + [random_text(100, n, 50) for n in range(186)]
    terms_df = revealing_terms(documents(spark, enumerate(texts))).select(
        "term", "disclosure"
    )
    # Ten of 200 documents contain the email, so a term found in all ten meets the threshold
    # with a document frequency of 13, but not 14.
    expected = {"doe": 1, "ada": math.log(10 / 13 * 20) / math.log(20)}
    assert dict(terms_df.collect()) == pytest.approx(expected)


def test_shared_context_counts_once_per_distinct_text(spark):
    def make_contact_passage(name, entity):
        return f"{random_text(30, 'opening', 50)} {name} {entity} {random_text(30, 'closing', 50)}"

    texts = [random_text(100, n, 50) for n in range(100)]
    texts += [
        f"{random_text(100, n, 50)} {make_contact_passage('Qwyx', EMAIL)}"
        for n in range(3)
    ]
    texts += [
        f"{random_text(100, n % 2, 50)} {make_contact_passage('Zebedee', '10.0.0.1')}"
        for n in range(6)
    ]
    terms = revealing_terms(documents(spark, enumerate(texts))).collect()
    assert terms == [("qwyx", pytest.approx(1), False)]
