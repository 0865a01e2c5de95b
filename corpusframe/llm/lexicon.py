"""A minimal acyclic transducer from words to token ids, kept in one flat file.

Words that end alike share their last states, so the automaton stays small.
Each arc carries an output number; the outputs along a word's path add up to
the word's position in sorted order, which points at its token ids.  The file
is memory-mapped, so all workers of a machine share one copy.
"""

from __future__ import annotations

import mmap
import struct
from array import array
from collections.abc import Iterable

_HEADER = "<4Q"


def compile_lexicon(entries: Iterable[tuple[bytes, bytes]], path: str) -> None:
    """Write the transducer of distinct ``(word, ids as 32-bit integers)`` entries."""
    entries = sorted(entries)
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    words_below: list[int] = []

    def frozen(final: bool, arcs: list) -> int:
        """The number of the one state with this finality and these arcs."""
        key = (final, tuple(arcs))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            words_below.append(final + sum(words_below[target] for _, target in arcs))
        return known[key]

    open_states: list[list] = [[False, []]]  # along the last word: finality, arcs so far
    last = b""
    for word, _ in [*entries, (b"", b"")]:  # the empty word closes all states but the root
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        while len(open_states) > shared + 1:
            final, arcs = open_states.pop()
            open_states[-1][1].append((last[len(open_states) - 1], frozen(final, arcs)))
        open_states += [[False, []] for _ in word[shared:]]
        open_states[-1][0] |= bool(word)
        last = word
    root = frozen(*open_states[0])

    first, labels, targets, outputs, finals = array("I", [0]), bytearray(), array("I"), array("I"), bytearray()
    for final, arcs in states:
        before = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            outputs.append(before)
            before += words_below[target]
        first.append(len(labels))
        finals.append(final)
    ids_end = array("I", [0])
    for _, ids in entries:
        ids_end.append(ids_end[-1] + len(ids))
    with open(path, "wb") as file:
        file.write(struct.pack(_HEADER, len(states), len(labels), len(entries), root))
        for numbers in (first, targets, outputs, ids_end):
            file.write(numbers.tobytes())
        file.write(bytes(labels) + bytes(finals))
        file.writelines(ids for _, ids in entries)


class Lexicon:
    """Look words up in a compiled file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        states, arcs, words, self._root = struct.unpack_from(_HEADER, self._map)
        view, at = memoryview(self._map), struct.calcsize(_HEADER)
        parts = []
        for count in (states + 1, arcs, arcs, words + 1):
            parts.append(view[at:at + 4 * count].cast("I"))
            at += 4 * count
        self._first, self._targets, self._outputs, self._ids_end = parts
        self._labels, self._finals, self._ids = at, at + arcs, at + arcs + states

    def get(self, word: bytes) -> bytes | None:
        """The ids of ``word``, or None if the lexicon lacks it."""
        state, number = self._root, 0
        for label in word:
            arc = self._map.find(label.to_bytes(), self._labels + self._first[state], self._labels + self._first[state + 1])
            if arc < 0:
                return None
            number += self._outputs[arc - self._labels]
            state = self._targets[arc - self._labels]
        if not self._map[self._finals + state]:
            return None
        return self._map[self._ids + self._ids_end[number]:self._ids + self._ids_end[number + 1]]
