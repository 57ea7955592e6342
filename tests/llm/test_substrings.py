"""Substring deduplication tests on synthetic texts: the automaton, both shard matching strategies and edge cases."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from coterie.llm.automaton import SuffixAutomaton, iter_maximal_spans


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5))
def test_matching_statistics_count_only_earlier_text(passages):
    full_text = "|".join(passages)
    automaton = SuffixAutomaton()
    starts = [
        sum(len(previous) + 1 for previous in passages[:n])
        for n in range(len(passages))
    ]
    for passage, start in zip(passages, starts):
        automaton.add(passage, start)
    for passage, start in zip(passages, starts):
        expected = [
            max(
                n
                for n in range(stop + 1)
                if passage[stop - n : stop] in full_text[: start + stop - 1]
            )
            for stop in range(1, len(passage) + 1)
        ]
        assert automaton.matching_statistics(passage, start) == expected


def test_maximal_spans():
    assert list(iter_maximal_spans([1, 2, 3, 4, 3, 0, 1, 2], 3)) == [(0, 4), (2, 5)]
