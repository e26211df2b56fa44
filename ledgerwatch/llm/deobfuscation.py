"""Restoring disguised words with a noisy-channel decoder.

A disguised word ("l0ser", "s t u p i d", "mooooron") is an intended word sent
through a channel that swaps letters for look-alikes, repeats letters and puts
separators between them. Each written character opens a few intended ones; the
Viterbi path through that lattice under a character trigram model is the
restored word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.words import WORD_CHARACTERS, byte_class, portions, text_bytes, word_spans

# Letters that a digit or symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c",
}
SWAP_COST, REPEAT_COST, DROP_COST = 1.0, 0.5, 8.0  # negative log probabilities of what the channel does
SPACED_LETTERS = 3  # so many single characters in a row are read as one spaced-out word

# Model symbols: 0 is a word's edge, 1-26 are a-z, 27 is any other letter.
SYMBOLS = 28
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[0x61:0x7B] = _SYMBOL[0x41:0x5B] = np.arange(1, 27)
_SYMBOL[0x80:] = 27
_LETTER = byte_class([(0x41, 0x5A), (0x61, 0x7A)])
_LOOKALIKE = byte_class([(ord(c), ord(c)) for c in LOOKALIKES])
# Look-alikes that end a word; others there are mostly plain punctuation.
_ENDING = byte_class([(0x30, 0x39), (ord("@"), ord("@")), (ord("$"), ord("$"))])


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS ** 3, np.int64)
    for batch in portions(batches):
        data, offsets = text_bytes(batch.column(0))
        for a in range(0, len(data), 1 << 22):
            s = np.concatenate(([0, 0], _SYMBOL[data[a:a + (1 << 22)]], [0]))
            # A run of other letters counts once for each of its bytes; edges never follow edges.
            codes = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
            counts += np.bincount(codes[(s[1:-1] > 0) | (s[2:] > 0)], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["trigram", "n"])


def letter_model(documents: DataFrame) -> np.ndarray:
    """Trigram costs (negative log probabilities) counted over every text.

    Each task adds up its own counts; the table that reaches the driver has at
    most ``SYMBOLS ** 3`` rows whatever the corpus holds.
    """
    rows = documents.select("text").mapInArrow(_trigrams, "trigram bigint, n bigint").groupBy("trigram").agg(
        F.sum("n").alias("n")).collect()
    counts = np.zeros(SYMBOLS ** 3)
    for row in rows:
        # An edge takes the place of whatever stood before the word.
        counts[row.trigram] = row.n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    counts[0, 0] = counts[:, 0].sum(axis=0)
    pairs = counts.sum(axis=0) + 0.1
    backoff = pairs / pairs.sum(axis=1, keepdims=True)
    return -np.log((counts + 2.0 * backoff) / (counts.sum(axis=2, keepdims=True) + 2.0))


def restore(written: str, costs: np.ndarray) -> str:
    """The likeliest intended word behind ``written``; letters only, in lower case."""
    paths = {(0, 0): (0.0, "")}
    before = ""
    for c in written.lower():
        options = [(letter, SWAP_COST) for letter in LOOKALIKES.get(c, "")]
        if c.isalpha():
            options.append((c, 0.0))
        if c == before:
            options.append(("", REPEAT_COST))
        elif not c.isalpha():
            options.append(("", DROP_COST if options else 0.0))
        longer: dict[tuple[int, int], tuple[float, str]] = {}
        for (x, y), (cost, word) in paths.items():
            for letter, extra in options:
                if letter:
                    z = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    state, new = (y, z), (cost + extra + costs[x, y, z], word + letter)
                else:
                    state, new = (x, y), (cost + extra, word)
                if state not in longer or new < longer[state]:
                    longer[state] = new
        paths, before = longer, c
    return min((cost + costs[x, y, 0], word) for (x, y), (cost, word) in paths.items())[1]


def disguised(column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Character runs of a column that look disguised, and the index of each one's text.

    These are words with a look-alike before a letter, with a digit, ``@`` or ``$``
    after one, or with a letter three times in a row, and rows of single characters.
    """
    data, offsets = text_bytes(column)
    if len(data) < 2:
        return [], np.zeros(0, np.int64)
    inside = WORD_CHARACTERS | _LOOKALIKE
    starts, ends = word_spans(data, offsets, inside)
    odd = np.zeros(len(data), bool)
    odd[:-1] = _LOOKALIKE[data[:-1]] & _LETTER[data[1:]] | _LETTER[data[:-1]] & _ENDING[data[1:]]
    odd[:-2] |= _LETTER[data[:-2]] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    odd = np.flatnonzero(odd)
    hits = np.searchsorted(starts, odd, side="right") - 1
    hits = np.unique(hits[(hits >= 0) & (odd + 1 < ends[hits])])  # not across two texts
    spans = list(zip(starts[hits].tolist(), ends[hits].tolist(), strict=True))
    # Rows of single characters within one text.
    text = np.searchsorted(offsets, starts, side="right")
    single = np.concatenate(([False], ends - starts == 1, [False]))
    joined = single[1:] & single[:-1]
    joined[1:-1] &= text[1:] == text[:-1]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], joined, [False])).astype(np.int8)))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if b - a + 1 >= SPACED_LETTERS:
            spans.append((int(starts[a - 1]), int(ends[b - 1])))
    words = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in spans]
    at = np.array([a for a, _ in spans], np.int64)
    return words, np.searchsorted(offsets, at, side="right") - 1
