"""Runs of words in whole batches of texts: which of them may be frequent, and how often each starts.

Hashes decide only what can't be frequent; counts go by the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomflow.llm.text_arrays import mix, runs, span_hashes, text_slices

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(10, 14)]] = True
_IN_WORD = ~_ENDS
_IN_WORD[[9, 32]] = False

#: Runs spelled out at a time; a block has some millions, which would take several times its text.
RUNS_AT_ONCE = 1 << 16


class Words:
    """The words of some texts as numbers of a list; `left` tells how many follow in the same piece, each included."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = _LOWER[data]
        inside = _IN_WORD[data]
        starts, ends = runs(inside, offsets)
        bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        spelled = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside]))
        found = spelled.dictionary_encode()
        self.numbers, self.list = found.indices.to_numpy().astype(np.int64), found.dictionary
        # Ends before each word are looked up, since a running count would take eight bytes for each byte of text.
        piece = np.searchsorted(np.flatnonzero(_ENDS[data]), starts) + np.searchsorted(offsets, starts, "right")
        last = np.append(np.flatnonzero(np.diff(piece)), len(piece) - 1)[: len(piece)]
        self.left = last[np.searchsorted(last, np.arange(len(piece)))] - np.arange(len(piece)) + 1

    def hashes(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size from 2 on, the places where a run of so many words starts, and the runs' hashes."""
        text = b"".join(x.encode() for x in self.list.to_pylist())
        ends = np.cumsum([0] + pc.binary_length(self.list).to_pylist())
        word = span_hashes(np.frombuffer(text, np.uint8), ends[:-1], ends[1:])[self.numbers] if len(self.numbers) else np.zeros(0, np.uint64)
        run = word
        for size in range(2, longest + 1):
            run = mix(run[: len(run) - 1] * np.uint64(0x9E3779B97F4A7C15) + word[size - 1 :])
            at = np.flatnonzero(self.left[: len(run)] >= size)
            yield size, at, run[at]

    def counts(self, size: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """The different runs that start at each word with the given size, spelled out, and how often each occurs."""
        place, run = np.arange(len(self.numbers)), self.numbers
        for n in range(1, int(size.max(initial=0)) + 1):
            if n > 1:  # a run is the number of its beginning and its last word
                _, run = np.unique((run << 32) | self.numbers[place + n - 1], return_inverse=True)
            done = size[place] == n
            _, first, often = np.unique(run[done], return_index=True, return_counts=True)
            first = place[done][first]
            for i in range(0, len(first), RUNS_AT_ONCE):
                some = first[i : i + RUNS_AT_ONCE]
                yield pc.binary_join_element_wise(*(self.list.take(pa.array(self.numbers[some + k])) for k in range(n)), " "), often[i : i + RUNS_AT_ONCE]
            place, run = place[~done], run[~done]


def words_of(column: pa.Array, limit: int) -> Iterator[Words]:
    """The words of a text column, some texts of about `limit` bytes at a time."""
    for _, _, data, offsets in text_slices(column, limit):
        yield Words(data, offsets)
