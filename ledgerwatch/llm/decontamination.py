"""Finding benchmark passages in documents by latent semantic retrieval.

Benchmark texts are cut into passages and weighted by TF-IDF, with document
frequencies counted over the whole corpus. A randomised SVD gives each block of
passages its latent space. Documents are read in overlapping windows of words: a
window that holds enough of any passage's weight is projected and compared with
all passages by cosine. Likely pairs are then checked word by word: the longest
common subsequence has to hold most of the passage, and where the text marks an answer
(by a question before it or the word "answer"), most of that has to be there too.
Reworded copies pass; texts on the same subject don't.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.latent_terms import leading_directions
from ledgerwatch.llm.words import WORD_CHARACTERS, by_portion, hash_words, portions
from ledgerwatch.plans.tables import table_path

PASSAGE_WORDS = 64        # longer benchmark texts are cut into passages of this length
WINDOW_WORDS = 128        # with a step of one passage, every passage lies whole in some window
LEAST_PASSAGE_WORDS = 8   # a shorter text says too little to be told from chance, unless it is an item's only one
DIMENSIONS = 256          # of the latent space
BLOCK_PASSAGES = 256      # passages that share a latent space
MOST_PASSAGES = 20_000    # passages that one pass over the documents looks for; bounds what tasks are sent
COMMON_WEIGHT = 1.0       # lighter words, those of over a third of all documents, don't count for the cosine
LEAST_COSINE = 0.3
LEAST_OVERLAP = 0.7       # share of the passage's words on the common subsequence
LEAST_ANSWER = 0.6        # share of the answer's words found in the window

STEPS_AT_ONCE = 1000      # bounds the memory for their vectors

MATCHES = "array<struct<item_id: bigint, cosine: double, overlap: double>>"


@dataclass
class Passage:
    item_id: int
    words: np.ndarray   # hashes in text order
    answer: np.ndarray  # hashes of the marked answer's words, if any
    terms: np.ndarray | None = None  # the words as places in the block's vocabulary


@dataclass
class Block:
    """Passages with a latent space of their own."""
    passages: list[Passage]
    vocabulary: np.ndarray  # ascending word hashes
    telling: np.ndarray     # whether a word counts for the cosine
    basis: np.ndarray       # terms x dimensions, times inverse document frequency
    latent: np.ndarray      # passages x dimensions, of length one


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and bounds of a column's texts, in lower case for all alphabets."""
    return hash_words(pc.utf8_lower(column), WORD_CHARACTERS)


def _cut(item_id: int, text: str) -> list[Passage]:
    words = _words(pa.array([text]))[0]
    # What stands after a question or the word "answer" is the answer.
    tail = re.split(r"\?|\banswer\b", text, flags=re.IGNORECASE)[-1] if re.search(r"\?\s*\w|\banswer\b\W*\w", text, re.IGNORECASE) else ""
    answer = _words(pa.array([tail]))[0] if tail else words[:0]
    cuts = [words[a:a + PASSAGE_WORDS] for a in range(0, max(len(words), 1), PASSAGE_WORDS)]
    return [Passage(item_id, cut, answer[np.isin(answer, cut)])
            for k, cut in enumerate(cuts) if len(cut) >= LEAST_PASSAGE_WORDS or k == 0 and len(cut)]


def _document_counts(documents: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary stands, and the number of documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(len(vocabulary), np.int64), 0
        for batch in portions(batches):
            words, bounds = _words(batch.column(0))
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = vocabulary[at] == words
            texts = np.repeat(np.arange(len(batch)), np.diff(bounds))
            seen = np.unique(texts[known] * len(vocabulary) + at[known]) % len(vocabulary)
            counts += np.bincount(seen, minlength=len(vocabulary))
            n += len(batch)
        words = np.append(np.flatnonzero(counts), -1)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.append(counts[words[:-1]], n))], ["word", "n"])

    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for row in documents.select("text").mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(
            F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    return counts[:-1], int(counts[-1])


def fit_blocks(documents: DataFrame, benchmark: DataFrame) -> list[list[Block]]:
    """Latent spaces for all passages of ``benchmark (item_id, text)``, in one list for each pass over the documents."""
    spark = documents.sparkSession
    passages = [p for row in benchmark.select("item_id", "text").filter("item_id is not null and text is not null")
                .distinct().orderBy("item_id", "text").toLocalIterator() for p in _cut(row.item_id, row.text)]
    if not passages:
        return []
    vocabulary = np.unique(np.concatenate([p.words for p in passages]))
    counts, n = _document_counts(documents, vocabulary)
    weights = np.log((n + 1) / (counts + 0.5)).clip(0.01)
    blocks = []
    for a in range(0, len(passages), BLOCK_PASSAGES):
        chosen = passages[a:a + BLOCK_PASSAGES]
        own = np.unique(np.concatenate([p.words for p in chosen]))
        weight = weights[np.searchsorted(vocabulary, own)]
        for passage in chosen:
            passage.terms = np.searchsorted(own, passage.words)
        terms = [np.unique(p.terms) for p in chosen]
        telling = weight >= COMMON_WEIGHT
        if not all(telling[t].any() for t in terms):  # a passage of common words only needs them
            telling[:] = True
        weight = np.where(telling, weight, 0.0)
        rows = spark.createDataFrame([(t.tolist(), weight[t].tolist()) for t in terms], "terms array<int>, weights array<double>")
        basis = leading_directions(rows, len(own), DIMENSIONS) * weight[:, None]
        latent = np.stack([basis[t].sum(axis=0) for t in terms])
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
        blocks.append(Block(chosen, own, telling, basis.astype(np.float32), latent.astype(np.float32)))
    step = MOST_PASSAGES // BLOCK_PASSAGES
    return [blocks[a:a + step] for a in range(0, len(blocks), step)]


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for at, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << at
    every = (1 << len(a)) - 1
    row = every
    for word in b:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & every
    return len(a) - row.bit_count()


def _search(words: np.ndarray, bounds: np.ndarray, block: Block, found: list[dict]) -> None:
    """Add the block's matches in each text to ``found``: item to best (cosine, overlap)."""
    at = np.minimum(np.searchsorted(block.vocabulary, words), len(block.vocabulary) - 1)
    known = block.vocabulary[at] == words
    # Vectors of steps of one passage length; a window is a step and the next one of the same text.
    counts = np.maximum(1, -(-np.diff(bounds) // PASSAGE_WORDS))
    texts = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    starts = bounds[texts] + (np.arange(len(texts)) - first[texts]) * PASSAGE_WORDS
    ends = np.minimum(starts + WINDOW_WORDS, bounds[texts + 1])
    for a in range(0, len(starts), STEPS_AT_ONCE):
        b = min(a + STEPS_AT_ONCE, len(starts))
        more = min(b + 1, len(starts))  # the last window reaches into the next step
        low, high = starts[a], starts[more] if more < len(starts) else len(words)
        telling = low + np.flatnonzero(known[low:high] & block.telling[at[low:high]])
        if not len(telling):
            continue
        step = np.searchsorted(starts, telling, side="right") - 1 - a
        new = np.flatnonzero(np.concatenate(([True], step[1:] != step[:-1])))
        sums = np.zeros((more - a + 1, block.basis.shape[1]), np.float32)
        sums[step[new]] = np.add.reduceat(block.basis[at[telling]], new, axis=0)
        follows = np.append(texts[a + 1:b] == texts[a:b - 1], b < len(texts) and texts[min(b, len(texts) - 1)] == texts[b - 1])
        vectors = sums[:b - a] + sums[1:b - a + 1] * follows[:, None]
        cosines = vectors @ block.latent.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        likely = np.argwhere(cosines >= LEAST_COSINE)
        present, window, before = np.zeros(len(block.vocabulary), bool), None, -1
        for w, p in likely.tolist():
            here = slice(int(starts[a + w]), int(ends[a + w]))
            if w != before:
                present[:] = False
                present[at[here][known[here]]] = True
                before, window = w, None
            passage = block.passages[p]
            # No subsequence is longer than the number of words that both have.
            if np.count_nonzero(present[passage.terms]) < LEAST_OVERLAP * len(passage.words):
                continue
            if len(passage.answer) and np.isin(passage.answer, words[here]).mean() < LEAST_ANSWER:
                continue
            window = words[here].tolist() if window is None else window
            overlap = common_subsequence(passage.words.tolist(), window) / len(passage.words)
            if overlap >= LEAST_OVERLAP:
                best = found[texts[a + w]].get(passage.item_id, (0.0, 0.0))
                found[texts[a + w]][passage.item_id] = max(best, (float(cosines[w, p]), overlap), key=lambda x: x[::-1])


def benchmark_matches(text: Column, blocks: list[Block]) -> Column:
    """Benchmark items found in the text, ordered by id; null and empty texts have none."""

    def search(column: pa.Array) -> pa.Array:
        words, bounds = _words(column)
        found: list[dict] = [{} for _ in range(len(column))]
        if len(words):
            for block in blocks:
                _search(words, bounds, block, found)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("overlap", pa.float64())]))
        return pa.array([[{"item_id": i, "cosine": c, "overlap": o} for i, (c, o) in sorted(f.items())] for f in found], kind)

    return F.arrow_udf(lambda column: by_portion(search, column), MATCHES)(text)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, cosine, overlap``: one row for each benchmark item found in a document.

    Rows of ``documents (doc_id, text)`` that repeat give repeated results. An
    empty benchmark, and one of null or wordless texts, finds nothing.
    """
    out = None
    for blocks in fit_blocks(documents, benchmark) or [[]]:
        hits = documents.select("doc_id", F.explode(benchmark_matches(F.col("text"), blocks)).alias("hit")).select("doc_id", "hit.*")
        out = hits if out is None else out.union(hits)
    return out


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated(spark.read.parquet(table_path(data_dir, "documents")),
                        spark.read.parquet(table_path(data_dir, "benchmark")))
