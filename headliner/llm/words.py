"""Words of many texts at once, as 64-bit codes in NumPy arrays.

A word is a run of bytes other than space and the controls 9 to 13, which is what
`bytes.split()` returns. A code depends on the word's bytes alone, so codes made by
different tasks agree. Two different words share a code with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
WORD_CLASS = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Bytes of text hashed at a time; the working arrays take about 40 times as much.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole of each 64-bit code."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_BYTE_CODES = BYTE_CODES.copy()
LOWER_BYTE_CODES[65:91] = BYTE_CODES[97:123]


def word_codes(data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and code of each word of a byte array; `lower` reads A-Z as a-z."""
    inside = np.concatenate(([False], ~WHITE_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, dtype=np.uint64)
    place = np.arange(len(data), dtype=np.int64)
    first = np.repeat(starts, ends - starts)
    place = place[inside[1:-1]] - first
    table = LOWER_BYTE_CODES if lower else BYTE_CODES
    spread = mix(table[data[inside[1:-1]]] + place.astype(np.uint64) * _STEP)
    offsets = np.concatenate(([0], np.cumsum(ends - starts)[:-1]))
    return starts, ends, mix(np.add.reduceat(spread, offsets))


def run_codes(words: np.ndarray, length: int) -> np.ndarray:
    """Code of each run of `length` consecutive words, by the place of its first word."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(0x2545F4914F6CDD1D) + words[k:k + n]
    return mix(total)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into pieces of whole texts of about CHUNK_BYTES.

    Yields the row of the first text, the bytes of the texts with a line feed after each,
    and where each text starts (one more entry for the end). Nulls count as empty.
    """
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.binary())
    row, batch, size = 0, [], 0
    for i, text in enumerate(texts.to_pylist()):
        batch.append(text or b"")
        size += len(batch[-1]) + 1
        if size >= CHUNK_BYTES:
            yield row, *_joined(batch)
            row, batch, size = i + 1, [], 0
    if batch:
        yield row, *_joined(batch)


def _joined(batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate(([0], np.cumsum([len(x) + 1 for x in batch])))
    return np.frombuffer(b"\n".join([*batch, b""]), dtype=np.uint8), starts


def coded_texts(texts: pa.Array, lower: bool = False) -> Iterator[np.ndarray]:
    """The word codes of each text, in order."""
    for _, data, bounds in text_chunks(texts):
        starts, _, codes = word_codes(data, lower)
        cuts = np.searchsorted(starts, bounds)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield codes[a:b]
