import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from eventfeat.llm.common.staging import stage
from eventfeat.llm.jobs import get_default_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, random_text, table

ITEM = random_text(20, "item")
CLEAN = random_text(2000, "clean")

# The email address is synthetic.
ROWS = [
    (1, CLEAN),
    (1, CLEAN),
    (2, f"{CLEAN} again"),
    (3, random_text(80, 3).upper()),
    (4, f"{random_text(80, 4)} {ITEM}"),
    (5, f"{random_text(80, 5)} jo@mail.example.com"),
    (None, random_text(80, 6)),
]
RETAINED_DOCUMENTS = [
    (1, CLEAN),
    (5, f"{random_text(80, 5)} [EMAIL]"),
    (None, random_text(80, 6)),
]


def write_corpus(spark, data_dir, rows):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(spark, [(1, ITEM)], item_id=pa.int64(), text=pa.string())
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df = input_df = write_corpus(spark, tmp_path, ROWS)
    expected_ids = [[1, 1, 2, 4, 5, None], [1, 4, 5, None], [1, 5, None], [1, 5, None]]
    for (name, transform), ids in zip(corpus_pipeline.STAGES, expected_ids):
        docs_df = stage(transform(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_df.dtypes
        assert to_multiset(docs_df.select("doc_id")) == to_multiset(
            (doc_id,) for doc_id in ids
        ), name
    assert to_multiset(docs_df.select("doc_id", "text", "n_chars")) == to_multiset(
        (*r, len(r[1])) for r in RETAINED_DOCUMENTS
    )


def test_pipeline_tokenizes_retained_documents_after_sanitisation(spark, tmp_path):
    write_corpus(spark, tmp_path, ROWS + EDGE_CASE_ROWS)
    tokenizer = Tokenizer.from_file(str(get_default_tokenizer_path()))
    actual_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_ids")
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in RETAINED_DOCUMENTS
    )


def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path):
    docs_df = write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    for (name, transform), expected_count in zip(
        corpus_pipeline.STAGES, [0, 7, 11, 11, 11], strict=True
    ):
        assert (
            len(transform(spark, docs_df, str(tmp_path)).collect()) == expected_count
        ), name
        assert (
            transform(spark, docs_df.filter("false"), str(tmp_path)).collect() == []
        ), name
