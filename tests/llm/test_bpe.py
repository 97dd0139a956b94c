import hashlib
import json
import random
import struct
from functools import cache
from itertools import pairwise, product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventfeat.llm import jobs
from eventfeat.llm.bpe import backtracking, tokens
from eventfeat.llm.bpe.backtracking import BacktrackingEncoder, BoundedCache
from eventfeat.llm.bpe.codec import Codec
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, random_text, table

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Synthetic test inputs, including special token strings.
EDGE_CASE_TEXTS = [
    "It's <|endoftext|>THEY'LL<|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> a</w>",
    "ΟΔΟΣ οδός İstanbul ǅ ẞ e\u0301 \u0301 Å 한국어 \u1112\u1161\u11ab 漢字 ٣ ½ 12345",
    "tabs\t\tand\r\n\x85 \x1c\x1f \u180e\u200b\u3000 spaces   ",
    "a" * 3000 + "!" * 3001 + "ab" * 1000,
]


@cache
def codec_and_library(name):
    path = jobs.get_default_tokenizer_path().with_name(name)
    return Codec(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(name, texts):
    codec, reference = codec_and_library(name)
    ids = codec.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_edge_case_and_random_texts(name):
    rng = random.Random(0)
    alphabet = "".join(EDGE_CASE_TEXTS[:3])
    random_texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(1000)]
    assert_matches_reference_tokenizer(name, ["", *EDGE_CASE_TEXTS, *random_texts])


def test_matches_reference_on_first_two_unicode_planes():
    characters = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint <= 0xDFFF
    ]
    assert_matches_reference_tokenizer(
        TOKENIZER_FILES[0], [f"a{c}\u0323b {c}." for c in characters]
    )


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(vocab, k=2)
        if left + right not in vocab and len(left + right) < 7:
            vocab.append(left + right)
            merges.append((left, right))
    encoder = BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    for letters in product("ab", repeat=9):
        parts = list(letters)
        while candidates := [
            (merges.index(p), i) for i, p in enumerate(pairwise(parts)) if p in merges
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert [
            vocab[token_id] for token_id in encoder.encode("".join(letters))
        ] == parts


def test_round_trip_matches_reference_on_corpus(spark, corpus_dir, corpus_texts):
    reference = codec_and_library(TOKENIZER_FILES[0])[1]
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        parts = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(part).hexdigest() for part in parts))
        )
    assert to_multiset(jobs.bpe_round_trip(spark, corpus_dir)) == to_multiset(expected)


def test_lossless_tokenizer_round_trips_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, random_text(400_000, "long")), (2, EDGE_CASE_TEXTS[0])]
    path = jobs.get_default_tokenizer_path().with_name(TOKENIZER_FILES[1])
    decoded = tokens.decode(tokens.encode(documents(spark, rows), path), path)
    assert to_multiset(decoded) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_null_and_unknown_ids_are_skipped(spark):
    rows = [(1, None), (2, []), (3, [None, 518, -1, 10**6, 49407])]
    encoded = table(spark, rows, doc_id=pa.int64(), token_ids=pa.list_(pa.int32()))
    decoded = tokens.decode(encoded, jobs.get_default_tokenizer_path())
    assert sorted(decoded.collect()) == [(1, ""), (2, ""), (3, "the</w> <|endoftext|>")]


def test_rejects_unsupported_normalizer():
    spec = json.loads(jobs.get_default_tokenizer_path().read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="normalizer"):
        Codec(json.dumps({**spec, "normalizer": {"type": "NFKD"}}))


def test_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(backtracking, "MAX_MEMO_BYTES", 1000)
    squares = BoundedCache(lambda number: number**2)
    assert [squares[number] for number in range(100)] == [
        number**2 for number in range(100)
    ]
    assert len(squares) <= 10
