"""Words of a text column as byte ranges and 64-bit hashes, computed with numpy.

Tasks that run Python get whole Arrow batches; these helpers find and hash all
words of a batch at once, so no Python code runs per word. A null text has no
words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 4 << 20
_SPAN = 1 << 18
_PRIME = 0x9E3779B97F4A7C15
_BYTES = np.random.RandomState(20240229).randint(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes 0x20 and 0x09-0x0D separate words.
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``BATCH_BYTES`` of text (a longer text stands alone)."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH_BYTES, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and where each row starts (with the end as last entry)."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the number of its first word (with the end as last)."""
    inside = IN_WORD[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = rows[(rows > 0) & (rows < len(data))]
    before[cuts], after[cuts - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, rows)


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _grown_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        out = []
        for base in (_PRIME, pow(_PRIME, -1, 2**64)):
            steps = np.full(max(size, _SPAN), base, np.uint64)
            steps[0] = 1
            out.append(np.multiply.accumulate(steps))
        _powers = tuple(out)
    return _powers


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, equal for equal words wherever they stand."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, low + _SPAN, "right")))
        span = data[low:ends[stop - 1]]
        powers, inverse = _grown_powers(len(span) + 1)
        total = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(_BYTES[span] * powers[:len(span)], out=total[1:])
        first = starts[at:stop] - low
        out[at:stop] = mix((total[ends[at:stop] - low] - total[first]) * inverse[first])
        at = stop
    return out


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive entries; entry i stands for the run starting at i."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + n]
    return mix(out)
