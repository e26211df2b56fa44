"""License scan by template markup.

A license template is its wording with two kinds of markup: ``[[ ... ]]`` is
optional text, and ``<<n>>`` stands for zero to ``n`` words of any kind (names,
years). A template is compiled to a token automaton; a text is accepted where
every mandatory word stands exactly as written. Upper and lower case A-Z and
punctuation don't count. Besides, plain mentions of a license by name are
located and counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm.words import WORD_CHARACTERS, hash_word, hash_words, portions
from ledgerwatch.plans.tables import table_path

# Names of licenses and the label that a mention gives.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Labels and wording of common license notices.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 [[(the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at <<12>> Unless "
                   "required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS]]"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "[[(subject to the limitations in the disclaimer below)]] provided that the following conditions are met"),
    ("cc-by-4.0", "licensed under [[a]] [[the]] Creative Commons Attribution 4.0 International License"),
    ("cc-by-4.0", "licensed under CC BY 4.0"),
    ("cc-by-nc-4.0", "licensed under [[a]] [[the]] Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-any", "free software [[;]] you can redistribute it and/or modify it under the terms of the GNU <<2>> "
                "General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mit", "Released under the [[terms of the]] MIT License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

MENTION_SCORE = 0.5  # a license is named, but no template's wording begins
_SCHEMA = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
           "labels string, score double")


@dataclass(frozen=True)
class Automaton:
    """States are positions in the wording.

    ``word[s]`` is the hash that leads from state s to s + 1, ``jumps[s]`` are
    states reached without a word, and ``loops[s]`` is true where any word keeps
    the state. ``need[s]`` counts the mandatory words before s.
    """
    word: tuple[int | None, ...]
    jumps: tuple[tuple[int, ...], ...]
    any_word: tuple[bool, ...]
    need: tuple[int, ...]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def compile_template(markup: str) -> Automaton:
    """Compile a template; it has to begin with a mandatory word."""
    word: list[int | None] = []
    jumps: list[tuple[int, ...]] = []
    any_word, need, opened = [], [0], []
    for part in re.findall(r"\[\[|\]\]|<<\d+>>|(?:(?!\[\[|\]\]|<<\d+>>).)+", markup, re.DOTALL):
        if part == "[[":
            opened.append(len(word))
            steps = [(None, (len(word) + 1,), False)]
        elif part == "]]":
            start = opened.pop()
            jumps[start] += (len(word),)
            steps = []
        elif part.startswith("<<"):
            steps = [(None, (len(word) + k + 1,), True) for k in range(int(part[2:-2]))]
        else:
            steps = [(hash_word(w), (), False) for w in _words(part)]
        for value, to, gap in steps:
            word.append(value)
            jumps.append(to)
            any_word.append(gap)
            need.append(need[-1] + (value is not None and not opened))
    if not word or word[0] is None:
        raise ValueError("a template begins with a mandatory word")
    return Automaton(tuple(word), tuple(jumps), tuple(any_word), tuple(need))


def matched_share(automaton: Automaton, words: np.ndarray) -> float:
    """Share of the mandatory words matched in a row from the first word on; 1 if the template is accepted."""
    final = len(automaton.word)
    states, best = {0}, 0
    for value in [*words.tolist(), None]:
        open_states = list(states)
        while open_states:
            s = open_states.pop()
            for to in automaton.jumps[s] if s < final else ():
                if to not in states:
                    states.add(to)
                    open_states.append(to)
        best = max(best, *(automaton.need[s] for s in states))
        if best == automaton.need[final]:
            return 1.0
        states = {s + 1 for s in states if automaton.word[s] is not None and automaton.word[s] == value
                  or automaton.any_word[s]}
        if not states:
            break
    return best / automaton.need[final]


@lru_cache(maxsize=1)
def _compiled() -> tuple[tuple[str, Automaton], ...]:
    return tuple((label, compile_template(markup)) for label, markup in TEMPLATES)


@lru_cache(maxsize=1)
def _phrases() -> tuple[tuple[str, np.ndarray], ...]:
    return tuple((label, np.array([hash_word(w) for w in phrase.split()], np.uint64))
                 for phrase, label in PHRASES.items())


def _places(words: np.ndarray, owners: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Positions where the phrase's words stand in a row within one text."""
    at = np.flatnonzero(words == phrase[0])
    for k in range(1, len(phrase)):
        at = at[at + k < len(words)]
        at = at[(words[at + k] == phrase[k]) & (owners[at + k] == owners[at])]
    return at


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, 1):
        words, bounds = hash_words(batch.column(1), WORD_CHARACTERS)
        n = len(batch)
        owners = np.repeat(np.arange(n), np.diff(bounds))
        places: list[list[int]] = [[] for _ in range(n)]
        base: list[set[str]] = [set() for _ in range(n)]
        labels: list[set[str]] = [set() for _ in range(n)]
        score = np.zeros(n)
        for label, phrase in _phrases():
            for at in _places(words, owners, phrase).tolist():
                text = owners[at]
                places[text].append(at - int(bounds[text]))
                base[text].add(label)
                score[text] = max(score[text], MENTION_SCORE)
        for label, automaton in _compiled():
            first = np.array([w for w in automaton.word[:2] if w is not None], np.uint64)
            for at in _places(words, owners, first).tolist():
                text = owners[at]
                reach = words[at:min(int(bounds[text + 1]), at + len(automaton.word) + 1)]
                share = matched_share(automaton, reach)
                score[text] = max(score[text], share)
                if share == 1.0:
                    labels[text].add(label)
        yield pa.RecordBatch.from_arrays([
            batch.column(0).cast(pa.int64()), pa.array(np.diff(bounds).astype(np.int64)),
            pa.array([len(p) for p in places], pa.int64()),
            pa.array([min(p, default=None) for p in places], pa.int64()),
            pa.array([max(p, default=None) for p in places], pa.int64()),
            pa.array([",".join(sorted(b)) for b in base]),
            pa.array([",".join(sorted(b | own)) for b, own in zip(base, labels, strict=True)]),
            pa.array(score)],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License mentions and accepted templates of each row of ``documents (doc_id, text)``.

    ``n_base`` counts mentions by name, ``first_word`` and ``last_word`` are the
    smallest and largest word they start at (null without any), ``base_labels``
    their labels. ``labels`` adds those of accepted templates. ``score`` is the
    largest share of a template's mandatory wording that stands in a row, and at
    least one half where a license is named. Null and empty texts have no words,
    empty labels and score 0; repeated rows give equal results.
    """
    return documents.select("doc_id", "text").mapInArrow(_scan, _SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License scan of the ``documents`` table."""
    return scan_licenses(spark.read.parquet(table_path(data_dir, "documents")))
