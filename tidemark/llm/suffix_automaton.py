"""A word-level suffix automaton that tracks the first document containing each substring."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Each state represents substrings with the same end positions; state 0 is the empty string.

    Fields are indexed by state: ``moves`` holds its transitions by word, ``links`` its suffix link,
    ``lengths`` the length of its longest substring, and ``first_docs`` the ID of the document in
    which it first occurs.
    """

    moves: list[dict[Hashable, int]]
    links: list[int]
    lengths: list[int]
    first_docs: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[Hashable]]]) -> SuffixAutomaton:
        """Build an automaton from ``(doc_id, words)`` pairs sorted by ascending ``doc_id``."""
        transitions, links, lengths, first_docs = automaton = cls([{}], [-1], [0], [0])
        last = 0
        for doc_id, words in passages:
            # The None separator never occurs in a text, so matches cannot span two passages.
            for word in (*words, None):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_docs.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                first_docs.append(first_docs[target])
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
        return automaton

    def matching_statistics(
        self, words: Iterable[Hashable], doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among smaller document IDs."""
        transitions, links, lengths, first_docs = self
        state = length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_docs[target] < doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            yield length

    def maximal_matches(
        self, words: Sequence[Hashable], doc_id: int, min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the ``(start, end)`` range of each maximal match of at least ``min_words`` words."""
        prev_length = 0
        for end, length in enumerate([*self.matching_statistics(words, doc_id), 0]):
            if length <= prev_length and prev_length >= min_words:
                yield end - prev_length, end
            prev_length = length
