"""Words of large blocks take little memory beside the text."""

import tracemalloc

import numpy as np
import pyarrow as pa

from roomflow.llm.word_runs import words_of


def test_memory_of_a_block_is_a_few_times_its_text():
    text = " ".join(["a" * 99] * 40_000)
    tracemalloc.start()
    (words,) = words_of(pa.array([text]), len(text))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words.numbers) == 40_000 and peak < 16 * len(text)


def test_many_runs_are_counted_once_each():
    (words,) = words_of(pa.array([" ".join(f"w{k}" for k in range(70_000)), "w0 w1. w1 w2"]), 1 << 30)
    found = {}
    for phrases, often in words.counts(np.minimum(words.left, 2)):
        assert len(phrases) == len(often)
        found |= dict(zip(phrases.to_pylist(), often.tolist(), strict=True))
    assert found["w0 w1"] == found["w1 w2"] == 2 and found["w69999"] == found["w1"] == found["w2"] == 1
    assert len(found) == 70_000 + 2
