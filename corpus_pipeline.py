"""Convert raw documents to training token IDs: filter, deduplicate, sanitise and tokenise.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, regardless of column names. Every stage accepts
nulls in any column, duplicate rows, text of any length and empty input; see each operator's
docstring for how these cases are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from eventfeat.llm.bpe import tokens
from eventfeat.llm.common.staging import stage
from eventfeat.llm.decontamination.overlap import drop_contaminated
from eventfeat.llm.jobs import get_default_tokenizer_path, read_corpus_table
from eventfeat.llm.near_dedup.simhash import drop_near_duplicates
from eventfeat.llm.pii.sanitise import sanitise_in_place
from eventfeat.llm.quality import drop_rejected


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return drop_rejected(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table("benchmark", spark, sf_dir))


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and values that reveal it, keeping all rows. Recompute `n_chars` if present."""
    sanitised = sanitise_in_place(docs)
    if "n_chars" not in docs.columns:
        return sanitised
    return sanitised.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and the decoded text.

    Null text produces no tokens.
    """
    return tokens.summarize_round_trip(
        tokens.encode(docs, get_default_tokenizer_path(), decode_again=True)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii", pii),
    ("bpe", bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared directory."""
    docs = read_corpus_table("documents", spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
