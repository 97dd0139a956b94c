"""Strict CSV field parsing.

Spark's `from_csv` maps fields to a single schema by position, and its casts are too lenient: they
accept `inf` as a number and a bare date as a timestamp. Column order varies between input files,
and invalid values must be reported to the sender, so values are validated by regex before casting.
"""

from __future__ import annotations

from eventfeat.functions import Sql, is_in, literal

NULL_VALUES = ("", "NaN")
MAX_MASKED_AMOUNT = 12

_QUOTE = literal('"')
_DOUBLED_QUOTE = literal('""')

# Possessive quantifiers keep matching linear and non-recursive, regardless of field length.
_FIELD_AND_COMMA = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

_DATE = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_PATTERNS = {
    "int": r"\A-?[0-9]+\z",
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A[0-9]+(?:\.[0-9]+)?\z",
    "date": rf"\A{_DATE}\z",
    "timestamp_ntz": rf"\A{_DATE} [0-9][0-9]?:[0-9][0-9]?:[0-9][0-9]?\z",
}


def split_fields(line: Sql) -> Sql:
    """Split a CSV line into fields, preserving quotes. Quoted commas are not delimiters."""
    quoted_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(_FIELD_AND_COMMA)})"
    )
    return f"if(contains({line}, {_QUOTE}), {quoted_fields}, split({line}, ','))"


def unquote_field(field: Sql) -> Sql:
    """Unquote a field, then trim leading and trailing spaces."""
    unquoted = (
        f"replace(substr({field}, 2, length({field}) - 2), {_DOUBLED_QUOTE}, {_QUOTE})"
    )
    return f"""trim(if({field} LIKE '"%"', {unquoted}, {field}))"""


def is_missing(field: Sql) -> Sql:
    """Check whether a field is null, empty or `NaN`."""
    return f"(isnull({field}) OR {is_in(field, NULL_VALUES)})"


def parse_value(field: Sql, type_name: str) -> Sql:
    """Parse a field as `type_name`, returning null if it is missing or invalid.

    All input doubles are masked monetary amounts, so a value above `MAX_MASKED_AMOUNT` was sent
    unmasked by mistake and is invalid.
    """
    value = f"try_cast({field} AS {type_name})"
    is_valid = f"{field} RLIKE {literal(_PATTERNS[type_name])}"
    if type_name == "double":
        is_valid += f" AND {value} <= {MAX_MASKED_AMOUNT}"
    return f"if({is_valid}, {value}, NULL)"
