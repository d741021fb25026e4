"""Cuts texts into the words that a byte-level BPE vocabulary expects, whole batches at a time.

The cuts are those of SPLIT_PATTERN: a run of letters, of digits or of other signs, each with one blank before it, a
shortened verb's ending such as 's, and what remains of white space.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE, LETTER, DIGIT, SIGN = range(4)
#: Characters that Unicode calls white space.
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def kinds() -> np.ndarray:
    """The kind of every code point."""
    by_category = {"L": LETTER, "N": DIGIT}
    table = np.fromiter((by_category.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    table[_SPACES] = SPACE
    return table


def word_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words start among the code points of some texts; `bounds` tells where each text begins and ends."""
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = kinds()[points]
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    start = first[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # White space before a word: its last character stands alone, and a blank joins the word.
    after = 1 + np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1:-1])
    start[after - 1] = True
    start[after[points[after - 1] == 32]] = False
    # Endings: an apostrophe that starts a word and the letters that belong to it.
    padded = np.append(points, np.zeros(3, points.dtype))
    quote = np.flatnonzero((points == 39) & start)
    one, two = padded[quote + 1], padded[quote + 2]
    inside = ~np.append(first, [True, True])[quote + 1]
    short = inside & np.isin(one, [ord(c) for c in "stmd"])
    pair = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    long = inside & pair & ~np.append(first, [True, True])[quote + 2]
    start[quote[short | long] + 1] = False
    rest = np.concatenate([quote[short] + 2, quote[long] + 3])
    start[rest[rest < n]] = True
    return np.flatnonzero(start)
