"""Word-level suffix automaton for a bounded shard of reference passages."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions, suffix link, maximum word count and earliest document id."""

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    holders: list[int]

    @classmethod
    def of(
        cls, passages: Iterable[tuple[int, Sequence[Hashable]]]
    ) -> "SuffixAutomaton":
        """Build an automaton from ``(doc_id, words)`` pairs sorted by ascending id."""
        transitions, links, lengths, first_doc_ids = automaton = cls(
            [{}], [-1], [0], [0]
        )
        last = 0
        for doc_id, words in passages:
            # The None sentinel prevents matches from crossing passage boundaries.
            for word in (*words, None):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = links[state]
                if state >= 0:
                    links[last] = automaton._split(state, word)
        return automaton

    def _split(self, state: int, word: Hashable) -> int:
        """Find or clone the state whose longest string is that of ``state`` plus ``word``."""
        transitions, links, lengths, first_doc_ids = self
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_doc_ids.append(first_doc_ids[target])
        links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    def matching_statistics(
        self, words: Iterable[Hashable], doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match with an earlier document ending at each word."""
        transitions, links, lengths, first_doc_ids = self
        state = length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_doc_ids[target] < doc_id:
                    state, length = target, length + 1
                    break
                if state == 0:
                    break
                state = links[state]
                length = lengths[state]
            yield length

    def maximal_spans(
        self, words: Iterable[Hashable], doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Merge overlapping or adjacent matches of at least ``min_words`` into half-open spans."""
        spans = []
        for end, length in enumerate(self.matching_statistics(words, doc_id), 1):
            if length >= min_words:
                if spans and end - length <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - length, end])
        return spans
