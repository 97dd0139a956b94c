import re

import pyarrow as pa

from eventfeat.llm.common import batches, text
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, table, words_of

TEXTS = [content or "" for _, content in EDGE_CASE_ROWS] + [
    random_text(n, n) for n in (255, 256, 257, 1000)
]


def test_match_spans_and_slicing_use_code_point_offsets(spark):
    slice_expr = text.slice_code_points(
        text.to_code_points("content"), "found.start", "found.stop"
    )
    df = table(spark, [(content,) for content in TEXTS], content=pa.string())
    df = df.selectExpr(
        "content", f"{text.find_match_spans('content', text.WORD_PATTERN)} AS places"
    )
    df = df.selectExpr("*", f"transform(places, found -> {slice_expr})")
    for content, spans, substrings in df.collect():
        expected = [(*m.span(), m[0]) for m in re.finditer(text.WORD_PATTERN, content)]
        assert (spans, substrings) == (expected, words_of(content))


def test_merges_overlapping_and_nested_but_not_adjacent_spans(spark):
    spans = [(20, 22), (0, 9), (2, 3), (8, 12), (12, 14), (20, 22)]
    spans_sql = ", ".join(
        f"named_struct('start', {start}, 'stop', {stop})" for start, stop in spans
    )
    [merged] = spark.sql(f"SELECT {text.merge_spans(f'array({spans_sql})')}").first()
    assert merged == [(0, 12), (12, 14), (20, 22)]


def test_batch_slices_respect_size_limit_and_preserve_words():
    slices = list(
        batches.slice_text_batches(
            [pa.record_batch({"text": [None, *TEXTS]})], limit=40
        )
    )
    actual = []
    for batch in slices:
        assert (
            len(batch) == 1
            or len(batches.string_buffers(batch["text"].fill_null(""))[0]) <= 40
        )
        actual += batches.list_array(*batches.split_words(batch["text"])).to_pylist()
    assert actual == [[], *map(words_of, TEXTS)]
