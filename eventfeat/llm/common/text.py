"""Spark SQL expressions over full texts that scale near-linearly with text length."""

from __future__ import annotations

from eventfeat.functions import Sql, literal, struct

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The `text` column, with nulls replaced by empty strings.
TEXT = "coalesce(text, '')"

# Identifies documents even with null or duplicate IDs. Only identical rows share a key.
DOCUMENT_KEY = struct(
    id="coalesce(bigint(doc_id), 0L)", content=f"xxhash64(isnull(doc_id), {TEXT})"
)

_PREFIX_SUM_BLOCK_SIZE = 256


def let(body: Sql, /, **bindings: Sql) -> Sql:
    """Bind names in `body` to values evaluated once. Later bindings can reference earlier ones.

    A plain alias is not enough: the optimizer may inline it into a lambda, where it would be
    re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def expand_struct(struct_expr: Sql) -> Sql:
    """Expand a struct into columns, evaluating it once regardless of downstream filters."""
    return f"inline(array({struct_expr}))"


def find_matches(text: Sql, pattern: str) -> Sql:
    """Return the leftmost non-overlapping matches of a regex."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def indices(start: Sql, stop: Sql) -> Sql:
    """Return the integers in `[start, stop)` as a possibly empty array."""
    return f"if({stop} > {start}, sequence({start}, {stop} - 1), array())"


def slice_array(values: Sql, start: Sql, stop: Sql) -> Sql:
    """Slice an array column or variable. In a lambda, `slice` would copy the whole array first."""
    return f"transform({indices(start, stop)}, _element -> {values}[_element])"


def find_match_spans(text: Sql, pattern: str) -> Sql:
    """Return the results of `find_matches` as structs of `start`, `stop` and `value`.

    `text` must be a column or variable name. Offsets are in code points.
    """
    increments = "transform(_found, (_value, _i) -> length(_gaps[_i]) + length(_value))"
    span = struct(
        start="_stops[_i] - length(_value)", stop="_stops[_i]", value="_value"
    )
    return let(
        f"transform(_found, (_value, _i) -> {span})",
        _found=find_matches(text, pattern),
        _gaps=f"if(size(_found) = 0, array(), split({text}, {literal(pattern)}))",
        _stops=_prefix_sums(increments),
    )


def merge_spans(spans: Sql) -> Sql:
    """Merge overlapping (`start`, `stop`) spans and return them in sorted order."""
    starts = "filter(_starts, (_at, _i) -> if(_i = 0, true, _at >= _stops[_i - 1]))"
    stops = "filter(_stops, (_at, _i) -> if(_i + 1 = size(_stops), true, _starts[_i + 1] >= _at))"
    return let(
        f"zip_with({starts}, {stops}, (_from, _to) -> {struct(start='_from', stop='_to')})",
        _spans=spans,
        _starts="sort_array(_spans.start)",
        _stops="sort_array(_spans.stop)",
    )


def gaps_between(spans: Sql, length: Sql) -> Sql:
    """Return the n + 1 gaps before, between and after n sorted spans.

    `spans` must be a column or variable name.
    """
    gap = struct(
        start=f"if(_gap = 0, 0, {spans}[_gap - 1].stop)",
        stop=f"if(_gap = size({spans}), {length}, {spans}[_gap].start)",
    )
    return f"transform(sequence(0, size({spans})), _gap -> {gap})"


def to_code_points(text: Sql) -> Sql:
    """Encode text as fixed-width UTF-32 so `slice_code_points` can slice it without scanning."""
    return f"encode({text}, 'UTF-32')"


def slice_code_points(code_points: Sql, start: Sql, stop: Sql) -> Sql:
    """Extract the substring between two offsets from the output of `to_code_points`."""
    byte_slice = (
        f"substring({code_points}, 4 * ({start}) + 1, 4 * (({stop}) - ({start})))"
    )
    # The decoder strips a leading byte-order mark (BOM), so prepend one to preserve the text's own.
    return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"


def _prefix_sums(values: Sql) -> Sql:
    """Compute prefix sums in small blocks, since appending to an array copies it."""

    def cumsum_from_zero(terms: Sql) -> Sql:
        append = "concat(_sums, array(element_at(_sums, -1) + _term))"
        return f"aggregate({terms}, array(0), (_sums, _term) -> {append})"

    block_size = _PREFIX_SUM_BLOCK_SIZE
    block = slice_array(
        "_terms", "_first", f"least(_first + {block_size}, size(_terms))"
    )
    shifted_sums = (
        f"transform(slice(_block, 2, {block_size}), _sum -> _sum + _carried[_b])"
    )
    return let(
        f"flatten(transform(_blocks, (_block, _b) -> {shifted_sums}))",
        _terms=values,
        _blocks=f"transform(sequence(0, size(_terms), {block_size}), _first -> {cumsum_from_zero(block)})",
        _carried=cumsum_from_zero(
            "transform(_blocks, _block -> element_at(_block, -1))"
        ),
    )
