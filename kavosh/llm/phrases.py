"""An Aho-Corasick automaton over phrases of whole words."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick


class PhraseAutomaton:
    """Finds any of a set of phrases in a list of words, in one pass.

    Words become codes of equal length, and every place in a code has its own
    64 letters.  Nodes then have few branches, and matches start and end with
    whole words.
    """

    def __init__(self, phrases: dict[tuple[bytes, ...], object]):
        words = sorted({word for phrase in phrases for word in phrase})
        self.places = 1
        while 64 ** self.places < len(words):
            self.places += 1
        self.codes = {w: "".join(chr(1 + 64 * p + (i >> 6 * p) % 64) for p in range(self.places))
                      for i, w in enumerate(words)}
        self.automaton = ahocorasick.Automaton()
        for phrase, value in phrases.items():
            self.automaton.add_word("".join([self.codes[w] for w in phrase]), (len(phrase), value))
        if phrases:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, object]]:
        """(start, end, value) of each phrase found, in order of its end."""
        if not self.codes:
            return
        get, unknown = self.codes.get, "\0" * self.places
        for at, (n, value) in self.automaton.iter("".join([get(w, unknown) for w in words])):
            end = (at + 1) // self.places
            yield end - n, end, value


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
