"""Decision tree that classifies text blocks as main content or boilerplate.

It uses the word count and link density of a block and its two neighbours, as in Kohlschütter,
Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features" (2010). These features
cannot distinguish user comments from article paragraphs, so a few markup features are added. The
tree is trained with MLlib and evaluated as a Spark SQL expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from eventfeat.functions import Sql, array, struct
from eventfeat.llm.common.batches import ship_package, slice_text_batches
from eventfeat.llm.common.staging import stage
from eventfeat.llm.extraction.blocks import BLOCK_TYPE, extract_text_blocks

MAX_DEPTH = 6
MIN_LEAF_BLOCKS = 5

# MLlib finds split thresholds without sampling for up to MAX_THRESHOLDS ** 2 blocks, so the tree
# is the same on any cluster.
MAX_THRESHOLDS = 128

# Feature expressions for the `block` at index `place` in `blocks`. Missing neighbours default to 0.
FEATURES = (
    "block.words",
    "block.link_density",
    "coalesce(get(blocks, place - 1).words, 0)",
    "coalesce(get(blocks, place - 1).link_density, 0)",
    "coalesce(get(blocks, place + 1).words, 0)",
    "coalesce(get(blocks, place + 1).link_density, 0)",
    "block.sibling_words",
    "int(block.in_leading_container)",
    "int(block.near_headline)",
    "int(block.is_heading)",
    "int(block.in_article)",
    "int(block.in_furniture)",
)


@dataclass(frozen=True)
class BlockClassifier:
    """A fitted tree stored as the SQL predicate `is_main`, which can be saved and read as text."""

    is_main: Sql

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> BlockClassifier:
        """Train on pages with columns `html` and `main_blocks` (the text of each block to keep).

        Raises ValueError if the pages contain no text.
        """
        example_expr = struct(
            features=array(f"double({feature})" for feature in FEATURES),
            label="double(array_contains(main_blocks, block.text) IS TRUE)",
        )
        pages_df = _with_blocks(labelled_df, "main_blocks")
        blocks_df = pages_df.selectExpr(
            f"inline(transform(blocks, (block, place) -> {example_expr}))"
        )
        train_df = stage(blocks_df, "labelled_blocks")
        if train_df.isEmpty():
            raise ValueError("the labelled pages hold no text to learn from")
        estimator = DecisionTreeClassifier(
            impurity="entropy",
            maxDepth=MAX_DEPTH,
            maxBins=MAX_THRESHOLDS,
            minInstancesPerNode=MIN_LEAF_BLOCKS,
            seed=0,
        )
        tree = estimator.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        return cls(_parse_tree_to_sql(iter(tree.toDebugString.splitlines()[1:])))

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and the main `text` for each input row, without a shuffle.

        Character references are decoded, whitespace is collapsed, and blocks are joined with a
        single space. Pages that are null, empty or have no main blocks yield an empty string.
        Pages are parsed in full, even if long or malformed. Duplicate rows and rows with no ID
        or URL each produce an output row. Other columns are not read.
        """
        main_blocks_expr = f"filter(blocks, (block, place) -> {self.is_main})"
        return _with_blocks(pages_df, "page_id", "url").selectExpr(
            "page_id", "url", f"concat_ws(' ', {main_blocks_expr}.text) AS text"
        )


def _with_blocks(pages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    ship_package(pages_df.sparkSession)
    list_type = to_arrow_type(DataType.fromDDL(f"array<{BLOCK_TYPE}>"))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            blocks = pa.array(
                [extract_text_blocks(html) for html in batch["text"].to_pylist()],
                list_type,
            )
            yield batch.drop_columns("text").append_column("blocks", blocks)

    schema = f"{pages_df.select(*passthrough_cols).schema.toDDL()}, blocks array<{BLOCK_TYPE}>"
    return pages_df.selectExpr(
        *passthrough_cols, "coalesce(html, '') AS text"
    ).mapInArrow(parse_batches, schema)


def _parse_tree_to_sql(lines: Iterator[str]) -> Sql:
    """Convert the next subtree in MLlib's `toDebugString` output to a SQL expression.

    A subtree is either a `Predict` leaf or an `If`/`Else` split with a subtree in each branch.
    """
    line = next(lines).strip()
    split = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)
    if split is None:
        return str(float(line.removeprefix("Predict:")) == 1)
    left_expr = _parse_tree_to_sql(lines)
    next(lines)
    return f"if({FEATURES[int(split[1])]} <= {split[2]}D, {left_expr}, {_parse_tree_to_sql(lines)})"
