"""SQL expressions that detect e-mail addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from dataclasses import dataclass

from eventfeat.functions import Sql, literal, struct
from eventfeat.llm.common.text import find_match_spans

_DIGITS = "regexp_replace(found.value, '[^0-9]', '')"
_LUHN_TERM = "if(place % 2 = 0, int(digit), 2 * int(digit) - if(digit > '4', 9, 0))"
_LUHN_TERMS = (
    f"transform(split(reverse({_DIGITS}), ''), (digit, place) -> {_LUHN_TERM})"
)
_PASSES_LUHN = f"aggregate({_LUHN_TERMS}, 0, (total, term) -> total + term) % 10 = 0"


@dataclass(frozen=True)
class EntityType:
    """A PII regex with SQL expressions to validate and normalise each match, bound as `found`."""

    name: str
    pattern: str
    is_valid: Sql
    identity: Sql


# The possessive quantifiers and lookbehinds do not affect results. They prevent long runs of digits
# or letters from overflowing the stack or being rescanned from every position.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid="true",
        identity="lower(found.value)",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_valid="forall(split(found.value, '[.]'), part -> double(part) <= 255)",
        identity="found.value",
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        is_valid=f"if(length({_DIGITS}) BETWEEN 14 AND 19, {_PASSES_LUHN}, false)",
        identity=_DIGITS,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        is_valid=f"length({_DIGITS}) BETWEEN 10 AND 15",
        identity=_DIGITS,
    ),
)


def span(kind: Sql, rank: int, entity: Sql = "bigint(NULL)") -> Sql:
    """Build a span struct for the match `found` that sorts by start, then by its kind's `rank`."""
    return struct(
        start="found.start", rank=str(rank), stop="found.stop", kind=kind, entity=entity
    )


def find_entity_spans(text: Sql) -> Sql:
    """Return the sorted entity spans in the column or SQL variable named by `text`.

    `entity` is a hash of the entity type and normalised value. Matches of each type are leftmost
    and non-overlapping, and invalid ones are dropped entirely. Different types may overlap.
    """
    span_arrays = []
    for rank, entity_type in enumerate(ENTITY_TYPES):
        valid_matches = f"filter({find_match_spans(text, entity_type.pattern)}, found -> {entity_type.is_valid})"
        entity_span = span(
            literal(entity_type.name), rank, f"xxhash64({rank}, {entity_type.identity})"
        )
        span_arrays.append(f"transform({valid_matches}, found -> {entity_span})")
    return f"if({text} RLIKE '[0-9@]', sort_array(concat({', '.join(span_arrays)})), array())"
