"""Phrases and their counts as small acyclic automata.

Phrases are read in sorted order; beginnings and endings that several of them
share are stored once. The automaton gives each phrase its place in the sorted
order, and the counts stand in a list by place.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

Phrase = tuple[str, ...]


def shared_words(a: Phrase, b: Phrase) -> int:
    """How many words both begin with."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


class CountTransducer:
    """``states`` holds for each state whether a phrase ends there, how many
    end there or later, and its (word, next state) pairs in sorted order."""

    def __init__(self, sorted_counts: Iterable[tuple[Phrase, int]]):
        self.states: list[tuple[bool, int, tuple]] = []
        self.counts: list[int] = []
        known: dict[tuple, int] = {}
        path: list[list] = [[False, []]]  # the states of the latest phrase, still open
        latest: Phrase = ()

        def close(depth: int) -> None:
            while len(path) > depth:
                ends, arcs = path.pop()
                state = (ends, tuple(arcs))
                if state not in known:
                    known[state] = len(self.states)
                    self.states.append((ends, ends + sum(self.states[to][1] for _, to in arcs), state[1]))
                if path:
                    path[-1][1].append((latest[len(path) - 1], known[state]))

        for phrase, count in sorted_counts:
            shared = shared_words(latest, phrase)
            close(shared + 1)
            path.extend([False, []] for _ in phrase[shared:])
            path[-1][0] = True
            latest = phrase
            self.counts.append(count)
        close(0)
        self.start = len(self.states) - 1

    def __iter__(self) -> Iterator[tuple[Phrase, int]]:
        """All phrases in sorted order with their counts."""
        counts = iter(self.counts)
        todo: list[tuple[Phrase, int]] = [((), self.start)]
        while todo:
            phrase, state = todo.pop()
            ends, _, arcs = self.states[state]
            if ends:
                yield phrase, next(counts)
            todo.extend([(phrase + (word,), to) for word, to in reversed(arcs)])

    def compose(self, other: CountTransducer) -> Iterator[tuple[int, int]]:
        """Places, here and in ``other``, of each phrase that both hold."""
        todo = [(self.start, other.start, 0, 0)]
        while todo:
            state, other_state, place, other_place = todo.pop()
            (ends, _, arcs), (other_ends, _, other_arcs) = self.states[state], other.states[other_state]
            if ends and other_ends:
                yield place, other_place
            place, other_place = place + ends, other_place + other_ends
            starts = {}
            for word, to in other_arcs:
                starts[word] = to, other_place
                other_place += other.states[to][1]
            for word, to in arcs:
                if word in starts:
                    todo.append((to, starts[word][0], place, starts[word][1]))
                place += self.states[to][1]


def united(transducers: Iterable[CountTransducer]) -> Iterator[tuple[Phrase, int]]:
    """All phrases of several automata in sorted order, their counts added up."""
    for phrase, same in groupby(heapq.merge(*transducers), itemgetter(0)):
        yield phrase, sum(count for _, count in same)


def beginnings(sorted_counts: Iterable[tuple[Phrase, int]], shortest: int, least: int) -> Iterator[tuple[Phrase, int]]:
    """Every beginning of ``shortest`` words or more whose phrases, which stand
    side by side in sorted order, have counts of ``least`` or more in sum."""
    latest: Phrase = ()
    sums: list[int] = []  # for each beginning of the latest phrase, what was counted so far
    for phrase, count in chain(sorted_counts, [((), 0)]):
        shared = shared_words(latest, phrase)
        while len(sums) > shared:
            total = sums.pop()
            if total >= least and len(sums) + 1 >= shortest:
                yield latest[:len(sums) + 1], total
            if sums:
                sums[-1] += total
        if phrase:
            sums.extend([0] * (len(phrase) - len(sums)))
            sums[-1] += count
        latest = phrase
