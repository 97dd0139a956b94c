"""DuckDB equivalents of the jobs in `eventfeat.llm.jobs` that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_TEXTS = f"(SELECT doc_id, {_WORDS} AS words FROM documents)"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _unnest_words(relation: str) -> str:
    return f"""(
        SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM {relation})"""


def _word_windows(relation: str, size: int | str, partition_by: str = "doc_id") -> str:
    """Build a subquery of all n-grams of `size` words as `passage`, with `start` and `stop`."""
    return f"""(
        SELECT * EXCLUDE (place), place AS start, place + {size} AS stop,
            string_agg(word, ' ') OVER (PARTITION BY {partition_by} ORDER BY place
                ROWS BETWEEN CURRENT ROW AND {size} - 1 FOLLOWING) AS passage
        FROM {_unnest_words(relation)} QUALIFY stop <= n_words + 1)"""


def _repeated_word_positions(size: int, scope: str) -> str:
    """Build a subquery of the word positions covered by n-grams that repeat within `scope`."""
    return f"""(
        SELECT DISTINCT doc_id, unnest(range(start, stop)) AS place FROM (
            SELECT * FROM {_word_windows(_TEXTS, size)}
            QUALIFY count(*) OVER (PARTITION BY {scope}) > 1))"""


def _count_matches(pattern: str) -> str:
    return f"len(regexp_extract_all(coalesce(text, ''), '{pattern}'))"


def _count_matching_lines(pattern: str) -> str:
    return f"len(list_filter(lines, lambda line: regexp_matches(line, '{pattern}')))"


SUBSTRING_DEDUP = f"""
    WITH kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM {_unnest_words(_TEXTS)} ANTI JOIN {_repeated_word_positions(35, "passage")} USING (doc_id, place)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(text, '')) AS kept_sha256
    FROM {_TEXTS} LEFT JOIN kept USING (doc_id)"""

QUALITY_RULES = rf"""
    WITH measured AS (
        SELECT doc_id, len({_WORDS}) AS n_words, {_count_matches(r"[^\x20\x09-\x0D]")} AS word_chars,
            {_count_matches("[#*$%&|<>]")} AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            coalesce(covered, 0) AS n_repeat_words,
            n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
            (if(n_words < 50, 1, 0) + if(2 * n_repeat_words > n_words, 2, 0)
                + if(10 * n_symbols > n_words, 4, 0)
                + if(10 * {_count_matches(r"\p{Lu}")} > 3 * word_chars, 8, 0)
                + if(10 * {_count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]")} > 4 * word_chars, 16, 0)
                + if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 32, 0)
                + if(10 * n_dup_lines > 3 * len(lines), 64, 0)
                + if(10 * {_count_matching_lines(r"^[ \t]*[-*•‣◦] ")} > 9 * len(lines), 128, 0)
                + if(10 * {_count_matching_lines(r"(\.\.\.|…) *$")} > 3 * len(lines), 256, 0)
            )::BIGINT AS failure_bits
        FROM (
            SELECT *, list_filter(
                string_split(coalesce(text, ''), chr(10)),
                lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
            FROM documents)
        LEFT JOIN (
            SELECT doc_id, count(*) AS covered FROM {_repeated_word_positions(3, "doc_id, passage")}
            GROUP BY doc_id) USING (doc_id))
    SELECT * EXCLUDE (failure_bits), failure_bits IN (0, 64) AS kept, failure_bits,
        3 AS policy_version
    FROM measured"""

BENCHMARK_DECONTAMINATION = f"""
    WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
    items AS (
        SELECT row_number() OVER () AS item, item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words,
            least(len(words), 10) AS size
        FROM benchmark WHERE size > 0),
    by_size AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM texts),
    found AS MATERIALIZED {_word_windows("by_size", "size", "doc_id, size")},
    wanted AS MATERIALIZED {_word_windows("items", "size", "item")},
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
            string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
        FROM (
            SELECT doc_id, item_id, unnest(range(found.start, found.stop)) AS place
            FROM found JOIN wanted USING (passage))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(ids, '')) AS items_sha256,
        hits.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""
