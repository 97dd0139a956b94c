"""Exact, linear-time byte-pair encoding of a single pre-token, without replaying the merges.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text in isolation yields the same two tokens. The encoder greedily
picks the longest token compatible with the previous one and backtracks if there is none. See van
Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence

import ahocorasick

MAX_MEMO_BYTES = 48 << 20

_MEMO_SLOT_BYTES = 48
_UNMERGED = -1


class BoundedCache(dict):
    """Cache that computes values on a miss and is cleared once it exceeds `MAX_MEMO_BYTES`."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute, self._bytes = compute, 0

    def __missing__(self, key: Hashable):
        if self._bytes > MAX_MEMO_BYTES:
            self.clear()
            self._bytes = 0
        value = self[key] = self._compute(key)
        self._bytes += key.__sizeof__() + value.__sizeof__() + _MEMO_SLOT_BYTES
        return value


class BacktrackingEncoder:
    """BPE encoder built from a symbols-to-token-ID mapping and merges in priority order."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[tuple[str, str]]
    ) -> None:
        vocab_size = self._size = max(ids.values()) + 1
        self._never = len(merges)
        self._rank = [_UNMERGED] * vocab_size
        self._parts = [None] * vocab_size
        self._merge_ranks = {}
        # A token is unreachable in any encoding if its own text does not encode to it.
        reachable = {
            symbols: token for symbols, token in ids.items() if len(symbols) == 1
        }
        seen = set(reachable)
        for rank, (left, right) in enumerate(merges):
            if left not in seen or right not in seen or left + right in seen:
                raise ValueError(
                    f"merge {rank} must make a new token from two earlier ones"
                )
            seen.add(left + right)
            token, pair_key = ids[left + right], ids[left] * vocab_size + ids[right]
            if left in reachable and right in reachable and self._stay_apart(pair_key):
                reachable[left + right] = token
            self._rank[token], self._parts[token] = rank, (ids[left], ids[right])
            self._merge_ranks[pair_key] = rank

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._length = [0] * vocab_size
        self._next_shorter = [None] * vocab_size
        for symbols, token in reachable.items():
            self._automaton.add_word(symbols, token)
            self._length[token] = len(symbols)
            prefixes = (symbols[:stop] for stop in range(len(symbols) - 1, 0, -1))
            self._next_shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), None
            )
        self._automaton.make_automaton()
        self._compatible = BoundedCache(self._stay_apart)

    def encode(self, symbols: str) -> list[int]:
        lengths = self._length
        next_shorter = self._next_shorter
        compatible = self._compatible
        longest_match = [None] * (len(symbols) + 1)
        for end_index, token in self._automaton.iter(symbols):
            longest_match[end_index + 1 - lengths[token]] = token

        # Only one compatible sequence reaches each position, so a failed branch is never retried.
        tokens = []
        position = 0
        token = longest_match[0]
        vocab_size = self._size
        while position < len(symbols):
            if token is None:
                token = tokens.pop()
                position -= lengths[token]
                token = next_shorter[token]
            elif not tokens or compatible[tokens[-1] * vocab_size + token]:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
            else:
                token = next_shorter[token]
        return tokens

    def _stay_apart(self, pair_key: int) -> bool:
        """Check that two tokens are compatible, i.e. no merge crosses the boundary between them.

        Undoes their merges in reverse order. At each step, the two tokens at the boundary must not
        have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        ranks = self._rank
        parts = self._parts
        merge_ranks = self._merge_ranks
        no_merge_rank = self._never
        (left, right), rank_limit = divmod(pair_key, self._size), no_merge_rank
        while merge_ranks.get(left * self._size + right, no_merge_rank) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], parts[left][1]
            elif ranks[right] == _UNMERGED:
                return True
            else:
                rank_limit = ranks[right] + 1
                right = parts[right][0]
        return False
