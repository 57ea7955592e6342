"""Word-level suffix automaton (Blumer et al., 1985) that tracks each phrase's first end position."""

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Recognises every contiguous word sequence in the passages added so far.

    Each word has a *position* that increases through the corpus. A state represents the phrases
    with the same set of end positions: ``length`` is the length of the longest, ``link`` is the
    suffix link, and ``first`` is the earliest end position.
    """

    def __init__(self):
        self.moves: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.first = [-1]
        self._last = 0

    def add(self, words: Sequence, start: int) -> None:
        """Append a passage beginning at position ``start``. Passages must be added in corpus order."""
        transitions = self.moves
        link = self.link
        length = self.length
        first_end = self.first
        last = self._last
        # None is an end-of-passage sentinel. It equals no word, so matches cannot span passages.
        for position, word in enumerate([*words, None], start):
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            first_end.append(position)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state < 0:
                continue
            next_state = transitions[state][word]
            if length[next_state] == length[state] + 1:
                link[last] = next_state
                continue
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            link.append(link[next_state])
            length.append(length[state] + 1)
            first_end.append(first_end[next_state])
            link[next_state] = link[last] = clone
            while state >= 0 and transitions[state][word] == next_state:
                transitions[state][word] = clone
                state = link[state]
        self._last = last

    def matching_statistics(self, words: Sequence, start: int) -> list[int]:
        """Return, per word, the length of the longest phrase ending there that also occurs earlier."""
        transitions = self.moves
        link = self.link
        length = self.length
        first_end = self.first
        state, match_length, match_lengths = 0, 0, []
        for position, word in enumerate(words, start):
            while True:
                next_state = transitions[state].get(word)
                if next_state and first_end[next_state] < position:
                    state, match_length = next_state, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            match_lengths.append(match_length)
        return match_lengths


def iter_maximal_spans(
    match_lengths: Sequence[int], min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for each maximal match of at least ``min_length`` words."""
    for stop, (length, next_length) in enumerate(
        zip(match_lengths, [*match_lengths[1:], 0]), 1
    ):
        if next_length <= length >= min_length:
            yield stop - length, stop
