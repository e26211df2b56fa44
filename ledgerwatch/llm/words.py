"""Vectorised word hashing over Arrow string columns.

Corpus-wide passes spend most of their time cutting texts into words. These
helpers work on the UTF-8 bytes of a whole Arrow batch at once, so a task
handles tens of megabytes a second without a Python object per word.

Word separators are ASCII bytes, which never occur inside a multi-byte
character, so cutting bytes and cutting code points give the same words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from zstandard import ZstdCompressor, ZstdDecompressor

PORTION_BYTES = 2 << 20
CHUNK_BYTES = 1 << 18  # bytes hashed at a time; a longer word is still hashed whole
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A 256-entry table, true for bytes inside the inclusive ``ranges``."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


WHITE_SPACE = byte_class([(0x09, 0x0D), (0x20, 0x20)])
NOT_SPACE = ~WHITE_SPACE
# Digits, letters and everything beyond ASCII.
WORD_CHARACTERS = byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Hand back what Arrow and the C library keep for later: a Python worker outlives its task and would hold on to it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def portions(batches: Iterable[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that their texts in ``column`` hold about ``PORTION_BYTES``, which bounds what a task needs."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + PORTION_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to
    release_memory()


def by_portion(judge: Callable[[pa.Array], pa.Array], column: pa.Array) -> pa.Array:
    """Apply a function of texts portion by portion."""
    batch = pa.RecordBatch.from_arrays([column], ["text"])
    parts = [judge(part.column(0)) for part in portions([batch])]
    return pa.concat_arrays(parts) if parts else judge(column)


def packed(column: pa.Array) -> pa.Array:
    """Each text compressed on its own, for steps that move whole texts; null counts as empty."""
    pack = ZstdCompressor(level=1).compress
    return pa.array(map(pack, pc.fill_null(column.cast(pa.binary()), b"").to_pylist()), pa.binary())


def unpacked(column: pa.Array) -> pa.Array:
    """The UTF-8 bytes of packed texts."""
    return pa.array(map(ZstdDecompressor().decompress, column.to_pylist()), pa.binary())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def byte_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    up, down = np.full(length, _MULTIPLIER), np.full(length, inverse)
    up[:1] = down[:1] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A 64-bit value for each byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


def word_spans(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of every run of ``keep`` bytes; runs stop where a text stops."""
    inside = keep[data]
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes with A-Z lower-cased; spans ascend and don't overlap."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, side="right")))
        part = data[base:ends[to - 1]]
        up, down = byte_powers(max(CHUNK_BYTES, 1 << (len(part) - 1).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_byte_values()[part] * up[:len(part)], out=sums[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        hashes[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(hashes)


def hash_words(column: pa.Array, keep: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and the n + 1 offsets of each text's words."""
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets, keep)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hash_word(word: str) -> int:
    """The hash that :func:`hash_words` gives this one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes.

    A text of fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * _MULTIPLIER + words[k:k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(rolled[a:b - width + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = whole * _MULTIPLIER + words[k:k + 1]
            sets.append(mix(whole))
        else:
            sets.append(rolled[:0])
    return sets
