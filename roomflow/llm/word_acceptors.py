"""Minimal acyclic acceptors of word lists, and the pairs that a single edit leads from one list to another."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class Acceptors:
    """States shared by all lists that are added: equal endings are one state, so they are compared by number."""

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}

    def add(self, words: Iterable[str]) -> int:
        """The start state of the minimal acceptor of the words."""
        arcs: list[dict[str, int]] = [{}]
        final = {0: False}
        for word in words:
            at = 0
            for c in word:
                if c not in arcs[at]:
                    arcs[at][c] = len(arcs)
                    final[len(arcs)] = False
                    arcs.append({})
                at = arcs[at][c]
            final[at] = True
        merged = [0] * len(arcs)
        for k in range(len(arcs) - 1, -1, -1):  # every state comes before those that it leads to
            own = {c: merged[to] for c, to in arcs[k].items()}
            key = (final[k], *sorted(own.items()))
            if key not in self._known:
                self._known[key] = len(self.arcs)
                self.arcs.append(own)
                self.final.append(final[k])
            merged[k] = self._known[key]
        return merged[0]

    def common(self, p: int, q: int) -> Iterator[str]:
        """The endings that both states accept."""
        waiting = [(p, q, "")]
        while waiting:
            p, q, ending = waiting.pop()
            if self.final[p] and self.final[q]:
                yield ending
            others = self.arcs[q]
            waiting += [(to, others[c], ending + c) for c, to in self.arcs[p].items() if c in others]


def one_edit_apart(shorter: Iterable[str], longer: Iterable[str]) -> set[tuple[str, str]]:
    """The pairs that the acceptors accept with one edit between them.

    These are two words of the shorter list that differ in one letter, the smaller one first, and a word of the
    shorter list with one of the longer list that has one letter more. Up to the edit both words take the same path.
    """
    states = Acceptors()
    found = set()
    none = states.add(())
    waiting = [(states.add(shorter), states.add(longer), "")]
    while waiting:
        p, q, path = waiting.pop()
        arcs = sorted(states.arcs[p].items())
        for k, (c, left) in enumerate(arcs):
            for d, right in arcs[k + 1 :]:
                found.update((path + c + end, path + d + end) for end in states.common(left, right))
        for d, after in states.arcs[q].items():
            found.update((path + end, path + d + end) for end in states.common(p, after))
        waiting += [(to, states.arcs[q].get(c, none), path + c) for c, to in arcs]
    return found
