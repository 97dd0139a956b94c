"""Document quality rules, with failures recorded in a bitmask.

Scanning the text is the expensive step, so it happens once: the metrics table stores each
document's metrics and one bit per failed rule. A policy is a versioned mask over those bits.
Applying another policy or running rule ablations needs only that table. Everything is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventfeat.functions import Sql, array, literal, named, struct
from eventfeat.llm.common.text import (
    TEXT,
    WORD_PATTERN,
    expand_struct,
    indices,
    let,
    find_matches,
)

# Failure condition per rule. Order determines the bit, so append new rules and never remove any.
RULES: dict[str, Sql] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 30 * word_chars",
    "few_letters": "100 * n_nonletters > 40 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
BULLET_PATTERN = r"^[\x20\x09]*[-*•‣◦]\x20"
ELLIPSES = ("...", "…")
PHRASE_WORDS = 3


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that reject a document. Never modify a version once it is used."""

    version: int
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))


BASE_POLICY = Policy(1, ("few_words", "repeated_phrases"))
STRICT_POLICY = Policy(2, tuple(RULES))
# Good documents often repeat a heading or notice; `repeated_phrases` catches the harmful cases.
DEFAULT_POLICY = Policy(3, tuple(name for name in RULES if name != "duplicate_lines"))
POLICIES = (BASE_POLICY, STRICT_POLICY, DEFAULT_POLICY)


def compute_quality_metrics(
    docs: DataFrame, passthrough_cols: Sequence[Sql] = ("doc_id",)
) -> DataFrame:
    """Return `passthrough_cols`, all metrics and `failure_bits` for each row, without a shuffle.

    Null or empty text scores 0 on every metric and fails only `few_words`. Long texts are not
    truncated. Duplicate rows and rows with a null id each produce their own output row, and
    empty input gives empty output. Other columns are not read.
    """
    bitmask = " | ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    metrics = docs.selectExpr(*passthrough_cols, expand_struct(_build_metrics_struct()))
    return metrics.selectExpr("*", f"{bitmask} AS failure_bits")


def apply_policy(metrics: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add `policy_version` and the `kept` flag to `metrics`, replacing them if already present."""
    policy_cols = named(
        policy_version=str(policy.version), kept=f"NOT {rejected_by(policy)}"
    )
    return metrics.drop("policy_version", "kept").select("*", *policy_cols)


def rejected_by(policy: Policy) -> Sql:
    return f"((failure_bits & {policy.mask}L) != 0)"


def drop_rejected(docs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    metrics = compute_quality_metrics(docs, ["struct(*) AS document"])
    return apply_policy(metrics, policy).filter("kept").select("document.*")


def compute_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Count the documents and words each policy keeps, both as is and with each rule toggled.

    The metrics table, whatever its size, is first aggregated to one row per `failure_bits` value.
    """
    cases = array(
        struct(
            policy_version=str(policy.version),
            rule=literal(name),
            mask=f"{policy.mask}L",
            bit=f"{bit}L",
        )
        for policy in policies
        for name, bit in RULE_BITS.items()
    )
    is_kept = "(failure_bits & mask) = 0"
    is_kept_if_toggled = "(failure_bits & (mask ^ bit)) = 0"
    aggregations = named(
        failing_docs="sum(if((failure_bits & bit) != 0, docs, 0))",
        kept_docs=f"sum(if({is_kept}, docs, 0))",
        kept_words=f"sum(if({is_kept}, words, 0))",
        kept_docs_if_switched=f"sum(if({is_kept_if_toggled}, docs, 0))",
        kept_words_if_switched=f"sum(if({is_kept_if_toggled}, words, 0))",
    )
    return (
        metrics.groupBy("failure_bits")
        .agg(*named(docs="count(*)", words="sum(n_words)"))
        .selectExpr("*", f"inline({cases})")
        .groupBy("policy_version", "rule", *named(in_policy="(mask & bit) != 0"))
        .agg(*aggregations)
    )


def _build_metrics_struct() -> Sql:
    ends_with_ellipsis = " OR ".join(
        f"endswith(rtrim(line), {literal(suffix)})" for suffix in ELLIPSES
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count({TEXT}, {literal(SYMBOL_PATTERN)})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words"),
        "n_capitals": f"regexp_count({TEXT}, {literal(UPPERCASE_PATTERN)})",
        "n_nonletters": f"regexp_count({TEXT}, {literal(NON_LETTER_PATTERN)})",
        "n_lines": "size(lines)",
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {literal(BULLET_PATTERN)}))",
        "n_ellipsis_lines": f"size(filter(lines, line -> {ends_with_ellipsis}))",
    }
    return let(
        struct({name: f"bigint({count})" for name, count in counts.items()}),
        words=find_matches(TEXT, WORD_PATTERN),
        lines=rf"filter(split({TEXT}, '\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
    )


def _count_repeated_words(words: Sql) -> Sql:
    """Build SQL that counts the words covered by repeated n-grams of length `PHRASE_WORDS`.

    Sorting makes equal n-grams adjacent. All are first sorted as integers (hash in the high bits,
    position in the low); only the few that share a hash are re-sorted as text for an exact count.
    """

    def filter_to_duplicates(items: Sql, match_template: Sql) -> Sql:
        adjacent_matches = [
            match_template.format(other=f"get({items}, i {sign} 1)") for sign in "-+"
        ]
        return f"filter({items}, (item, i) -> {' OR '.join(adjacent_matches)})"

    def ngram_at(start: Sql) -> Sql:
        return ", ".join(
            f"{words}[{start} + {offset}]" for offset in range(PHRASE_WORDS)
        )

    starts = indices("0", f"size({words}) - {PHRASE_WORDS - 1}")
    position = "int(key & 4294967295)"
    ngram_struct = struct(
        phrase=f"concat_ws(' ', {ngram_at(position)})", start=position
    )
    candidates = filter_to_duplicates("keys", "shiftright(item ^ {other}, 32) = 0")
    duplicates = filter_to_duplicates("phrases", "item.phrase = {other}.phrase")
    covered = f"transform({duplicates}, item -> sequence(item.start, item.start + {PHRASE_WORDS - 1}))"
    return let(
        f"size(array_distinct(flatten({covered})))",
        keys=f"sort_array(transform({starts}, i -> shiftleft(xxhash64({ngram_at('i')}), 32) | i))",
        phrases=f"sort_array(transform({candidates}, key -> {ngram_struct}))",
    )
