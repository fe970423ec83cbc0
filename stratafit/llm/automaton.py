"""Suffix automaton, a compact index of all substrings of a sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Each state represents the substrings with the same end positions; 0 is the empty string.

    ``moves`` holds the transitions by symbol. ``links`` holds the suffix links, which point to the
    state of the longest suffix that ends at more positions. ``lengths`` is the length of each
    state's longest substring, and ``first_ends`` is the end position of its first occurrence.
    """

    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]
    first_ends: list[int]

    @classmethod
    def of(cls, symbols: Iterable[int]) -> SuffixAutomaton:
        """Build the automaton incrementally in linear time (Blumer et al., 1985)."""
        transitions, links, lengths, first_ends = automaton = cls([{}], [-1], [0], [-1])
        last = 0
        for position, symbol in enumerate(symbols):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(position + 1)
            first_ends.append(position)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = links[state]
            if state >= 0:
                target = transitions[state][symbol]
                is_solid = lengths[target] == lengths[state] + 1
                links[last] = target if is_solid else automaton._split(state, symbol)
        return automaton

    def _split(self, state: int, symbol: int) -> int:
        """Clone a transition's target state to hold its shorter substrings; return the clone."""
        transitions, links, lengths, first_ends = self
        target = transitions[state][symbol]
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_ends.append(first_ends[target])
        links[target] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
        return clone

    def matching_statistics(
        self, symbols: Iterable[int | None], end: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each symbol.

        Only occurrences before position ``end`` of the indexed sequence count as matches.
        """
        transitions, links, lengths, first_ends = self
        state = length = 0
        for symbol in symbols:
            while True:
                target = transitions[state].get(symbol)
                if target and first_ends[target] < end:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            yield length
