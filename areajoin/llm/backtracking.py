"""Byte-pair encoding of one word in linear time (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is compatible: encoding
the pair's text on its own yields the same two tokens. The encoder greedily picks the longest token compatible with
the previous one and backtracks when there is none. Dead-end positions are memoized so they are never revisited.
"""

import math
from collections.abc import Iterable, Sequence

import ahocorasick

from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)


class BacktrackingEncoder:
    """BPE encoder over single-character symbols. Token ids are assigned to symbols first, then in merge order."""

    def __init__(self, symbols: Iterable[str], merges: Sequence[tuple[str, str]]):
        self.tokens = list(symbols)
        self._symbols = len(self.tokens)
        self._halves: list[tuple[int, int] | None] = [None] * self._symbols
        self._merged: dict[tuple[int, int], int] = {}
        token_to_id = {token: token_id for token_id, token in enumerate(self.tokens)}
        for left, right in merges:
            if (
                left not in token_to_id
                or right not in token_to_id
                or left + right in token_to_id
            ):
                raise ValueError(
                    "Every merge must join two earlier tokens into a new one"
                )
            self._halves.append((token_to_id[left], token_to_id[right]))
            token_to_id[left + right] = self._merged[self._halves[-1]] = len(
                self.tokens
            )
            self.tokens.append(left + right)

        # A token is unreachable from any input if its own text encodes to something else.
        reachable_ids = set(range(self._symbols))
        for (left, right), token_id in self._merged.items():
            if (
                left in reachable_ids
                and right in reachable_ids
                and self.compatible(left, right, until=token_id)
            ):
                reachable_ids.add(token_id)
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter: list[int | None] = [None] * len(self.tokens)
        for token_id in reachable_ids:
            token = self.tokens[token_id]
            self._matcher.add_word(token, token_id)
            prefixes = (
                token_to_id.get(token[:length])
                for length in range(len(token) - 1, 0, -1)
            )
            self._shorter[token_id] = next(
                (prefix for prefix in prefixes if prefix in reachable_ids), None
            )
        self._matcher.make_automaton()

    def compatible(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge across the token boundary would apply before both tokens are fully merged.

        Undoes the tokens' merges in reverse order, checking the pair at the boundary at each step. When two merges
        have the same rank, the leftmost applies first.
        """
        while self._merged.get((left, right), math.inf) >= until:
            if left < self._symbols and right < self._symbols:
                return True
            if left > right:
                until, left = left, self._halves[left][1]
            else:
                until, right = right + 1, self._halves[right][0]
        return False

    def encode(self, word: str) -> list[int]:
        tokens = self.tokens
        longest_prefix = self._shorter
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match: list[int | None] = [None] * (len(word) + 1)
        for last_index, token_id in self._matcher.iter(word):
            longest_match[last_index + 1 - len(tokens[token_id])] = token_id

        token_ids: list[int] = []
        dead_ends: set[int] = set()
        pos, candidate = 0, longest_match[0]
        while pos < len(word):
            if candidate is None:
                dead_ends.add(pos)
                previous_id = token_ids.pop()
                pos = pos - len(tokens[previous_id])
                candidate = longest_prefix[previous_id]
                continue
            end = pos + len(tokens[candidate])
            if end in dead_ends or (
                token_ids and not self.compatible(token_ids[-1], candidate)
            ):
                candidate = longest_prefix[candidate]
            else:
                token_ids.append(candidate)
                pos, candidate = end, longest_match[end]
        return token_ids
