"""Parse delivered CSV files, stored as one row per file with its feed and full text.

Files may have reordered, missing or extra columns, and may contain malformed lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventfeat.functions import Sql, is_in, literal, named, struct
from eventfeat.functions.csv_fields import (
    unquote_field,
    is_missing,
    split_fields,
    parse_value,
)
from eventfeat.sources.commits import CommitLog
from eventfeat.sources.schemas import FEEDS, SCHEMAS
from eventfeat.sources.scratch import ScratchStore

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LINES_PER_BLOCK = 4096

# Tables in which ingestion jobs store the digests of loaded files and the rejected lines.
CONTENT_DIGESTS = "contents"
QUARANTINE = "quarantine"

# When a user has multiple delivered records, the one that sorts last by these columns is current.
DELIVERY_ORDER = ("delivered_at", "file_id", "line_no")


def parse_lines(
    files: DataFrame, feeds: Sequence[str] = FEEDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the given feeds' files in a single scan, returning one row per non-empty data line.

    Each row has `file_id`, `feed`, the file's `keep` columns, `line_no` (1-based, counting every
    line) and the typed values, which `get_accepted_rows` maps to column names. Rejected lines also
    have `line_text` and a `reason`, the first that applies of `field_count` (field count differs
    from the header), `missing_uid` and `bad_value`.
    """
    slot_types = {
        slot: type_name
        for feed in feeds
        for slot, (_, type_name) in _assign_column_slots(feed).items()
    }
    raw_expr = struct(
        {slot: unquote_field(f"get(fields, places.{slot})") for slot in slot_types}
    )
    typed_expr = struct(
        {slot: parse_value(f"texts.{slot}", slot_types[slot]) for slot in slot_types}
    )
    invalid_conditions = [
        f"(isnull(typed.{slot}) AND NOT {is_missing(f'texts.{slot}')})"
        for slot in slot_types
    ]
    reason_expr = f"""CASE
        WHEN size(fields) <> header_size THEN 'field_count'
        WHEN {is_missing("texts.uid")} THEN 'missing_uid'
        WHEN {" OR ".join(invalid_conditions)} THEN 'bad_value' END"""
    header_indexes = struct(
        {slot: _header_index_expr(slot, feeds) for slot in slot_types}
    )
    lines_df = _extract_data_lines(
        files.filter(is_in("feed", feeds)), header_indexes, keep
    )
    parse_steps = {
        "fields": split_fields("line_text"),
        "texts": raw_expr,
        "typed": typed_expr,
        "reason": reason_expr,
    }
    for name, sql in parse_steps.items():
        # Explode a one-element array to evaluate the expression once per line. With a plain
        # projection, Catalyst would inline it at each of its many references.
        lines_df = lines_df.selectExpr("*", f"explode(array({sql})) AS {name}")
    rejected_text_expr = "if(isnull(reason), NULL, line_text) AS line_text"
    return lines_df.selectExpr(
        "file_id", "feed", *keep, "line_no", "typed.*", "reason", rejected_text_expr
    )


def stage_parsed_lines(
    scratch: ScratchStore,
    files: DataFrame,
    feeds: Sequence[str] = FEEDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Stage `parse_lines` output, partitioned by `feed` and `reason` for partition pruning."""
    return scratch.stage(
        parse_lines(files, feeds, keep), partition_by=["feed", "reason"]
    )


def get_accepted_rows(
    lines_df: DataFrame, feed: str, origin: Sequence[str] = ()
) -> DataFrame:
    """Return a feed's valid rows, with the `origin` columns followed by the feed's columns."""
    columns = [
        f"{slot} AS {name}" for slot, (name, _) in _assign_column_slots(feed).items()
    ]
    return lines_df.filter(f"feed = {literal(feed)} AND reason IS NULL").selectExpr(
        *origin, *columns
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the raw text of rejected lines, with their source location and rejection reason."""
    rejected_df = lines_df.filter("reason IS NOT NULL")
    return rejected_df.select("file_id", "line_no", "feed", "reason", "line_text")


def find_new_digests(files: DataFrame, commit_log: CommitLog) -> DataFrame:
    """Return each content `digest` not yet in `commit_log`, with its lowest `file_id`.

    Append the result to `CONTENT_DIGESTS` in the same commit as the data loaded from those files.
    Only partially aggregated digests are shuffled, however often a file is redelivered.
    """
    by_digest = files.groupBy(*named(digest="sha2(csv_text, 256)"))
    digests_df = by_digest.agg(*named(file_id="min(file_id)"))
    if commit_log.has(CONTENT_DIGESTS):
        return digests_df.join(
            commit_log.read_all(CONTENT_DIGESTS), "digest", "left_anti"
        )
    return digests_df


def _extract_data_lines(
    files: DataFrame, header_indexes: Sql, keep: Sequence[str]
) -> DataFrame:
    """Explode files into non-empty data lines, each with its header's size and column indexes."""
    header_trim_regex = literal(rf"\A{BYTE_ORDER_MARK}|\r\z")
    first_line = (
        rf"regexp_replace(substring_index(csv_text, '\n', 1), {header_trim_regex}, '')"
    )
    header = f"transform({split_fields(first_line)}, field -> {unquote_field('field')})"
    return (
        files.selectExpr("file_id", "feed", *keep, "csv_text", f"{header} AS header")
        .selectExpr("*", "size(header) AS header_size", f"{header_indexes} AS places")
        .selectExpr("*", r"posexplode(split(csv_text, '\r?\n')) AS (index, line_text)")
        .filter("index > 0 AND line_text <> ''")
        .selectExpr("* EXCEPT (csv_text, header, index)", "index + 1 AS line_no")
        # Validation costs far more than splitting lines, so spread large files across partitions.
        .repartition("file_id", expr(f"line_no DIV {LINES_PER_BLOCK}"))
    )


def _assign_column_slots(feed: str) -> dict[str, tuple[str, str]]:
    """Map each parsing slot to the name and type of the feed column it holds.

    Feeds share slots such as `int_1`. A separate expression for every feed's columns would generate
    code too large for the JVM to compile, tripling the cost per line.
    """
    slots, type_counts = {}, Counter()
    for field in SCHEMAS[feed]:
        type_name = field.dataType.simpleString()
        type_counts[type_name] += 1
        slots[
            "uid" if field.name == "uid" else f"{type_name}_{type_counts[type_name]}"
        ] = (field.name, type_name)
    return slots


def _header_index_expr(slot: str, feeds: Sequence[str]) -> Sql:
    """Build SQL for the slot's 0-based `header` index; -1 or null if the file or feed lacks it."""
    when_clauses = [
        f"WHEN {literal(feed)} THEN {literal(_assign_column_slots(feed)[slot][0])}"
        for feed in feeds
        if slot in _assign_column_slots(feed)
    ]
    return f"int(array_position(header, CASE feed {' '.join(when_clauses)} END)) - 1"
