"""Words of Arrow text columns as NumPy arrays: where they are, and 64-bit hashes of them.

A word is a run of bytes other than the ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return). Word and window hashes depend on the bytes alone, so equal words have
equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD1342543DE82EF95


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_STEP, n, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them may be used on their own."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of several documents, in order.

    ``first[d]`` to ``first[d + 1]`` are the words of document ``d``; word ``i`` is
    ``data[start[i]:end[i]]``, and ``hashes[i]`` its hash. A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.bounds = at - at[0]
        size = int(self.bounds[-1])
        self.data = np.frombuffer(data, np.uint8)[at[0]: at[0] + size] if size else np.zeros(0, np.uint8)
        self.space = _SPACE[self.data]
        before, after = np.ones(size, bool), np.ones(size, bool)
        before[1:], after[:-1] = self.space[:-1], self.space[1:]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < size)]
        before[inner], after[inner - 1] = True, True
        self.start = np.flatnonzero(before & ~self.space)
        self.end = np.flatnonzero(after & ~self.space) + 1
        self.first = np.searchsorted(self.start, self.bounds)
        self.counts = np.diff(self.first)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        length = self.end - self.start
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(padded) - 7,), "<u8", padded.tobytes(), strides=(1,))
        h = length.astype(np.uint64) * _ODD
        todo, at, left = np.arange(len(h)), self.start, length
        while len(todo):
            part = eight[at]
            short = left < 8
            part[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
            h[todo] = mix((h[todo] ^ part) * _ODD)
            more = left > 8
            todo, at, left = todo[more], at[more] + 8, left[more] - 8
        return h

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and whether its document has that many."""
        total = len(self.hashes)
        out, done, block, size = np.zeros(total, np.uint64), 0, self.hashes, 1
        while size <= n:
            if n & size:
                if done < total:
                    out[: total - done] += block[done:] * _power(done)
                done += size
            if size * 2 <= n:
                longer = block.copy()
                longer[: max(total - size, 0)] += block[size:] * _power(size)
                block = longer
            size *= 2
        last = np.repeat(self.first[1:], self.counts)
        return mix(out), np.arange(total) + n <= last


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of whole rows with about ``limit`` bytes of text at most (one row at least)."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < batch.num_rows:
        base = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, base + limit, "right")))
        yield batch.slice(begin, end - begin)
        begin = end
