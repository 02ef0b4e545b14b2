"""A word-level suffix automaton (Blumer et al., 1985) over passages from multiple documents."""

from collections.abc import Hashable, Iterator, Sequence


class SuffixAutomaton:
    """Index of every word substring in the added passages and the first document containing it.

    All substrings that reach a state have the same end positions, so they share that document.
    """

    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._first = [0]

    def add(self, words: Sequence[Hashable], doc_id: int) -> None:
        """Add a passage. Passages must be added in ascending ``doc_id`` order."""
        transitions = self._moves
        link = self._link
        length = self._length
        last = 0
        for word in words:
            if word in transitions[last]:
                last = self._own_state(last, word)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            self._first.append(doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = self._own_state(state, word)

    def matching_statistics(
        self, words: Sequence[Hashable], doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among lower document ids."""
        transitions = self._moves
        link = self._link
        length = self._length
        first_doc_id = self._first
        state = match_length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_doc_id[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            yield match_length

    def repeated_spans(
        self, words: Sequence[Hashable], doc_id: int, min_length: int
    ) -> list[list[int]]:
        """Return merged [start, stop) spans where ``min_length`` or more words match a lower-id document."""
        spans: list[list[int]] = []
        for stop, match_length in enumerate(self.matching_statistics(words, doc_id), 1):
            if match_length >= min_length:
                if spans and spans[-1][1] >= stop - match_length:
                    spans[-1][1] = stop
                else:
                    spans.append([stop - match_length, stop])
        return spans

    def _own_state(self, state: int, word: Hashable) -> int:
        """Return the state reached from ``state`` on ``word``, cloning it if it holds longer substrings."""
        transitions = self._moves
        link = self._link
        length = self._length
        target = transitions[state][word]
        if length[target] == length[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        self._first.append(self._first[target])
        link[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        return clone
