"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

Tasks that need every word of every text read Arrow batches and cut them into
blocks of a few megabytes, so memory stays bounded whatever the batch size (a
longer text is a block of its own). Words are runs of bytes other than space
and 0x09-0x0D, with A-Z lower-cased; those bytes never occur inside a
multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 1 << 16
#: Words are hashed a span of about so many bytes at a time, since hashing takes some 40 bytes of memory for each.
SPAN_BYTES = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values of an array of integers in order. Sorting takes a fraction of the time of numpy's own hashing."""
    values = np.sort(values)
    return values[np.concatenate((np.ones(min(len(values), 1), bool), values[1:] != values[:-1]))]


@dataclass
class Block:
    """Some rows of a batch: ``data`` are their bytes, lower-cased; row i has ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def column(self, name: str) -> np.ndarray:
        return self.rows.column(self.rows.schema.names.index(name)).to_numpy(zero_copy_only=False)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """64-bit hash and row number of each word, in order."""
        n = len(self.data)
        if not n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        solid = ~_SPACE[self.data]
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], solid[:-1]))
        after = np.concatenate((solid[1:], [False]))
        starts = np.flatnonzero(solid & (~before | edge[:-1]))
        ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
        hashes, at = np.empty(len(starts), np.uint64), 0
        while at < len(starts):
            # Equal words have equal hashes wherever their span begins.
            first = starts[at]
            to = max(int(np.searchsorted(ends, first + SPAN_BYTES, side="right")), at + 1)
            span, a, b = self.data[first : ends[to - 1]], starts[at:to] - first, ends[at:to] - first
            powers, inverse = _powers_to(max(len(span), SPAN_BYTES))
            sums = np.zeros(len(span) + 1, np.uint64)
            np.cumsum((span.astype(np.uint64) + np.uint64(1)) * powers[: len(span)], out=sums[1:])
            hashes[at:to] = (sums[b] - sums[a]) * inverse[a]
            at = to
        return mixed(hashes), np.searchsorted(self.offsets, starts, side="right") - 1


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[Block]:
    """Cut Arrow batches into blocks; a null text counts as empty."""
    for batch in batches:
        texts = batch.column(batch.schema.names.index(text)).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        _, places, data = texts.buffers()
        offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            end = int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1
            end = min(max(end, at + 1), at + BLOCK_ROWS, len(texts))
            yield Block(batch.slice(at, end - at), _LOWER[data[offsets[at] : offsets[end]]], offsets[at : end + 1] - offsets[at])
            at = end
