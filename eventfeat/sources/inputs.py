"""Read input tables from a data directory, matching columns to their declared schemas by name."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventfeat.functions.csv_fields import is_missing
from eventfeat.snapshot import Snapshot
from eventfeat.sources.folders import Location, short_digest
from eventfeat.sources.schemas import (
    EVENT_TIME_COLUMNS,
    EXPORT_ALIASES,
    SCHEMAS,
    TIME_PARTITION_COLUMNS,
)


class InputCatalog:
    """A catalog of tables, each stored as a `<name>.parquet` or `<name>.csv` file or directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._folder = Location(spark, str(data_dir))
        self._versions: dict[str, str] = {}
        self._complete: set[str] = set()

    def table(self, name: str, *snapshots: Snapshot) -> DataFrame:
        """Read a table with exactly its declared columns, in schema order.

        If snapshots are given, time-partitioned event tables are pruned to their history windows.
        An event time filter cannot do this, because Spark does not push `timestamp_ntz` predicates
        down to Parquet. A missing column raises an error.
        """
        location = self._locate(name)
        schema = SCHEMAS[name]
        if _is_csv(location):
            return read_csv_table(self.spark, location.pattern, schema)
        self._require_columns(location, name, snapshots)
        return _scan_parquet(location, name, snapshots).selectExpr(*schema.names)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored Parquet schema. CSV tables use the declared schema."""
        location = self._locate(name)
        return (
            self.table(name)
            if _is_csv(location)
            else self.spark.read.parquet(location.pattern)
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly arriving files."""
        location = self._folder / f"{name}.parquet"
        schema = SCHEMAS[name]
        self._require_columns(location, name)
        # The file source accepts a directory or a glob, but not the literal path of a single file.
        source = f"{location.pattern}{{,}}" if location.is_file() else location.pattern
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default the source skips files that are a week older than the newest it has seen.
        return (
            reader.option("maxFileAge", "36500d").parquet(source).select(*schema.names)
        )

    def versions(self, *names: str) -> dict[str, str]:
        """Return a fingerprint per table that changes when a file is added, removed or rewritten.

        Fingerprints are cached per `InputCatalog`, so all stages of a run use the same version.
        """
        for name in names:
            if name not in self._versions:
                self._versions[name] = _fingerprint(self._locate(name))
        return {name: self._versions[name] for name in names}

    def _require_columns(
        self, location: Location, name: str, snapshots: Sequence[Snapshot] = ()
    ) -> None:
        """Raise if the first scanned Parquet file lacks a column, which would be read as nulls."""
        if name in self._complete:
            return
        if not location.is_file():
            first_row = (
                _scan_parquet(location, name, snapshots)
                .select("_metadata.file_path")
                .first()
            )
            if first_row is None:
                return
            location = Location(self.spark, unquote(first_row.file_path))
        stored_cols = {
            column.lower()
            for column in self.spark.read.parquet(location.pattern).columns
        }
        missing_cols = [
            column for column in SCHEMAS[name].names if column not in stored_cols
        ]
        if missing_cols:
            raise ValueError(f"{location.path} lacks the columns {missing_cols}")
        self._complete.add(name)

    def _locate(self, name: str) -> Location:
        for suffix in ("parquet", "csv"):
            location = self._folder / f"{name}.{suffix}"
            if location.exists():
                return location
        raise FileNotFoundError(
            f"{self._folder.path} has neither {name}.parquet nor {name}.csv"
        )


def read_table(
    spark: SparkSession, data_dir: str, name: str, *snapshots: Snapshot
) -> DataFrame:
    """Read one input table from a data directory; see `InputCatalog.table`."""
    return InputCatalog(spark, data_dir).table(name, *snapshots)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a full-table CSV export, matching its columns by header name.

    Extra columns are ignored, and empty or `NaN` fields become null. Exports are assumed valid: the
    job fails on a missing column, inconsistent headers or, in Spark's default ANSI mode, an invalid
    cast. For files that may contain malformed lines, see `eventfeat.sources.deliveries`.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    aliases = {
        old: new for old, new in EXPORT_ALIASES.items() if new not in raw_df.columns
    }
    cast_exprs = []
    for field in schema:
        trimmed = f"trim({field.name})"
        type_name = field.dataType.simpleString()
        cast_exprs.append(
            f"CAST(if({is_missing(trimmed)}, NULL, {trimmed}) AS {type_name}) AS {field.name}"
        )
    return raw_df.withColumnsRenamed(aliases).selectExpr(*cast_exprs)


def _is_csv(location: Location) -> bool:
    return location.path.endswith(".csv")


def _scan_parquet(
    location: Location, name: str, snapshots: Sequence[Snapshot]
) -> DataFrame:
    df = location.spark.read.schema(SCHEMAS[name]).parquet(location.pattern)
    if snapshots and name in EVENT_TIME_COLUMNS:
        for partition_col in set(TIME_PARTITION_COLUMNS) & set(df.columns):
            df = df.filter(
                " OR ".join(
                    snapshot.in_history(partition_col) for snapshot in snapshots
                )
            )
    return df


def _fingerprint(location: Location) -> str:
    """Hash file paths, sizes and mtimes without reading contents, using Spark for directories."""
    if location.is_file():
        return short_digest(location.file_stamp())
    files_df = location.spark.read.load(
        location.pattern, "binaryFile", recursiveFileLookup=True
    )
    combined_hash = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return short_digest(str(combined_hash))
