"""Memory that tasks need for a block of texts, and words hashed alike wherever they stand."""

import tracemalloc

import numpy as np
import pyarrow as pa

from searchboard.llm import language_kernel, text_blocks


def _block(texts):
    (block,) = text_blocks.blocks(iter([pa.record_batch([pa.array(texts)], ["text"])]))
    return block


def _peak_mb(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_equal_words_have_equal_hashes_in_all_spans():
    """Words are shorter and longer than a span, and stand within and across texts."""
    words = [f"w{i * i % 4001}" for i in range(60_000)]
    words[777] = words[-1] = "long" * text_blocks.SPAN_BYTES
    found, row = _block([" ".join(words), "", " ".join(words[::-1]) + "\n", "w1"]).words()
    assert row.tolist() == [0] * len(words) + [2] * len(words) + [3]
    assert np.array_equal(found[: len(words)], found[len(words) : -1][::-1])
    assert len(set(zip(words, found.tolist()))) == len(set(words)) == len(set(found[: len(words)].tolist()))
    assert found[-1] == _block(["W1"]).words()[0][0] == found[words.index("w1")]


def test_hashing_words_takes_little_memory():
    block = _block([" ".join(f"word{i % 977}" for i in range(2_000))] * 120)
    assert len(block.data) > text_blocks.BLOCK_BYTES * 0.8
    assert _peak_mb(block.words) < 30


def test_scoring_languages_takes_little_memory():
    block = _block([f"a short text with number {i}" for i in range(2_000)])
    weights = np.ones((1 << language_kernel.FEATURE_BITS, 3), np.float32)
    assert _peak_mb(lambda: [language_kernel._unit(present) @ weights for _, present in language_kernel._presence(block)]) < 30
