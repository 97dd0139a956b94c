"""Hash bucketing for large numbers of small records, packed into array columns.

A Spark row costs several times the 16 bytes of one record, so each task instead emits one row per
bucket, storing that bucket's records in columnar form.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from eventfeat.llm.common.batches import list_array
from eventfeat.session import get_shuffle_partitions

MAX_ROWS_PER_PACK = 4096


@dataclass(frozen=True)
class Buckets:
    """A layout of `count` hash buckets, initially packed `per_row` adjacent buckets to a row.

    With more than `MAX_ROWS_PER_PACK` buckets, rows would be nearly empty. Adjacent buckets are
    then shuffled together and separated by a second shuffle.
    """

    count: int
    per_row: int

    @classmethod
    def of(cls, count: int) -> Buckets:
        return cls(count, math.ceil(count / MAX_ROWS_PER_PACK))

    def schema(self, array_fields: str) -> str:
        """Return the output schema of `pack` for the given array columns."""
        return f"bucket int, {array_fields}" + (
            ", neighbour array<int>" if self.per_row > 1 else ""
        )

    def pack(self, hashes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Pack the records in `columns` into rows, bucketed by the high 32 bits of their hashes."""
        buckets = (hashes >> np.uint64(32)) * np.uint64(self.count) >> np.uint64(32)
        if self.per_row == 1:
            return _pack_rows(buckets, columns)
        coarse_buckets, sub_buckets = np.divmod(buckets.astype(np.int32), self.per_row)
        return _pack_rows(coarse_buckets, {**columns, "neighbour": sub_buckets})

    def group(self, packed: DataFrame) -> GroupedData:
        """Repartition and group the packed rows by bucket."""
        if self.per_row > 1:
            packed = self._taken_apart(packed)
        num_partitions = min(self.count, get_shuffle_partitions(packed.sparkSession))
        return packed.repartitionById(num_partitions, "bucket").groupBy("bucket")

    def _taken_apart(self, packed: DataFrame) -> DataFrame:
        value_cols = packed.drop("bucket", "neighbour").columns

        def repack(table: pa.Table) -> pa.Table:
            buckets = table["bucket"][0].as_py() * self.per_row + unpack_column(
                table, "neighbour"
            )
            return pa.table(
                _pack_rows(
                    buckets, {name: unpack_column(table, name) for name in value_cols}
                )
            )

        # Salt with `per_row` values to keep each group about the size of one bucket.
        salted = packed.withColumn(
            "salt", pmod(xxhash64(*value_cols), lit(self.per_row))
        )
        schema = packed.drop("neighbour").schema
        return salted.groupBy("bucket", "salt").applyInArrow(repack, schema)


def unpack_column(table: pa.Table, column: str) -> np.ndarray:
    """Flatten one column of a group of packed rows into an array with one value per record."""
    return np.concatenate(
        [chunk.flatten().to_numpy() for chunk in table[column].chunks]
    )


def _pack_rows(buckets: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    # Downcast to the smallest dtype for a faster sort.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    sorted_buckets = buckets[order].astype(np.int32)
    bucket_starts = np.flatnonzero(np.diff(sorted_buckets, prepend=-1))
    offsets = np.append(bucket_starts, len(order))
    arrays = {
        name: list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": sorted_buckets[bucket_starts], **arrays})
