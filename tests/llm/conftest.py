from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(autouse=True)
def few_real_partitions(configure, many_partitions):
    """Run every shuffle with multiple partitions, as on a large corpus."""
    configure("spark.sql.shuffle.partitions", "3")


@pytest.fixture(scope="session")
def corpus_dir(shop_dir):
    """A realistic corpus of about 1,000 documents, with pages, labels and a benchmark."""
    return shop_dir


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(*table.to_pydict().values()))
