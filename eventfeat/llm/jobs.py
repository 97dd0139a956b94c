"""Jobs that run the corpus operators on a data folder and return a compact audit row per document.

The folder contains the Parquet tables `documents` (doc_id, text), `pages` (page_id, url, html),
`benchmark` (item_id, text) and `labels` (doc_id, quality, toxic). Text and token IDs are reported
as hashes so that runs can be compared cheaply; call the operators directly to get the full text.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from eventfeat.functions import Sql, is_in
from eventfeat.llm import quality, sharding
from eventfeat.llm.bpe import tokens
from eventfeat.llm.common.staging import stage
from eventfeat.llm.decontamination.overlap import find_overlap
from eventfeat.llm.extraction.labelled_pages import generate_labelled_pages
from eventfeat.llm.extraction.main_text import BlockClassifier
from eventfeat.llm.language_model.scoring import score_documents
from eventfeat.llm.near_dedup.simhash import group_near_duplicates
from eventfeat.llm.pii.entities import ENTITY_TYPES
from eventfeat.llm.pii.sanitise import sanitise
from eventfeat.llm.substring_dedup.unitigs import remove_repeated_passages
from eventfeat.llm.toxicity.chain import fit_chain
from eventfeat.sources.folders import Location

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(
        (Location(spark, str(data_dir)) / f"{name}.parquet").pattern
    )


def get_default_tokenizer_path() -> Path:
    return Path(os.environ[TOKENIZER_FOLDER_VARIABLE]) / TOKENIZER_FILE


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and report word counts and the remaining text's hash."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards with equal row counts, co-locating identical texts.

    `size` is the record size: the text plus an 8-byte length field. `law` is the balancing
    criterion. `grown_shard` is null because changing the shard count requires a new run.
    """
    metadata_df = sharding.compute_text_metadata(_read_documents(spark, data_dir))
    links_df = sharding.link_groups(metadata_df, "text_hash")
    return sharding.assign_shards(metadata_df, links_df).selectExpr(
        "doc_id",
        "bytes + 8 AS size",
        "crc32 AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    return group_near_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    docs_df = _read_documents(spark, data_dir)
    tokenizer_path = tokenizer_file or get_default_tokenizer_path()
    return tokens.summarize_round_trip(
        tokens.encode(docs_df, tokenizer_path, decode_again=True)
    ).drop("token_ids")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with boilerplate removed."""
    classifier = BlockClassifier.fit(generate_labelled_pages(spark))
    extracted_df = classifier.extract(read_corpus_table("pages", spark, data_dir))
    return extracted_df.selectExpr("*", "bigint(length(text)) AS n_chars")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failed-rule bitmask and whether it is kept."""
    metrics_df = stage(
        quality.compute_quality_metrics(_read_documents(spark, data_dir)),
        "quality_ledger",
    )
    return quality.apply_policy(metrics_df).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{quality.rejected_by(quality.BASE_POLICY)} AS base_failed",
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each quality policy, as defined and with one rule toggled at a time."""
    return quality.compute_ablations(
        quality.compute_quality_metrics(_read_documents(spark, data_dir))
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    benchmark_df = read_corpus_table("benchmark", spark, data_dir)
    return find_overlap(_read_documents(spark, data_dir), benchmark_df).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an HMM trained on about 90% of the corpus."""
    return score_documents(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity with a classifier chain that predicts `junk` first."""
    docs_df = _read_documents(spark, data_dir)
    labels_df = read_corpus_table("labels", spark, data_dir)
    categories_df = labels_df.selectExpr("doc_id", "quality = 0 AS junk", "toxic")
    predictions_df = fit_chain(docs_df, categories_df, ["junk", "toxic"]).predict(
        docs_df
    )
    return predictions_df.select(
        "doc_id", "toxic", "toxic_probability", "junk_probability"
    )


def pii_sanitisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII entities in each document and the terms that could disclose PII.

    `spans` lists both as `kind:start:stop`; `base_sha256` hashes the entity spans only.
    """

    def format_spans(spans: Sql) -> Sql:
        span_expr = "concat_ws(':', span.kind, string(span.start), string(span.stop))"
        return f"concat_ws(',', transform({spans}, span -> {span_expr}))"

    def filter_spans(*kinds: str) -> Sql:
        return f"filter(spans, span -> {is_in('span.kind', kinds)})"

    kinds = [entity_type.name for entity_type in ENTITY_TYPES]
    return sanitise(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *[f"bigint(size({filter_spans(kind)})) AS n_{kind}" for kind in kinds],
        f"sha2({format_spans(filter_spans(*kinds))}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table("documents", spark, data_dir)
