"""Phrases against a count of everything in plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from ledgerwatch.llm import phrases as module
from ledgerwatch.llm.phrases import collocations, document_collocations


def expected(rows, reported=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[k:k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    covered = Counter()
    for (lang, *words), a in counts.items():
        if len(words) == 3 and a >= 10:
            for part in ((lang, *words[:2]), (lang, *words[1:])):
                covered[part] = max(covered[part], a)
    out = []
    for key, a in counts.items():
        lang, *words = key
        if len(words) < 2 or a < 10 or (covered[key] and 100 * covered[key] >= 50 * a):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks, result = Counter(), []
    for lang, score, a, phrase, l, r in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= reported:
            result.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return result


def made_up(seed, count):
    """Invented texts in which some words often stand together."""
    pick = random.Random(seed)
    units = ["new york city", "New York", "of the", "the", "a", "été là", "run", "run run run run", "x", "big; deal", "b\tc", "\n", "."]
    return [(pick.choice(["en", "fr", None]), " ".join(pick.choices(units, k=pick.randrange(60)))) for _ in range(count)]


@pytest.mark.parametrize("sample", [1, 8, 10**9])
def test_matches_a_count_of_everything(spark, monkeypatch, sample):
    monkeypatch.setattr(module, "SAMPLE", sample)  # the largest has an empty sample: every phrase comes from further passes
    rows = [*made_up(3, 150), ("en", None), ("en", ""), ("de", "ein Wort"), ("en", "long " * 30000), (None, "\t .;")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, word string").repartition(3)
    got = sorted(tuple(r) for r in collocations(table).collect())
    assert got == sorted(expected(rows)) and len(got) > 10


def test_full_filter_and_short_report(spark, monkeypatch):
    monkeypatch.setattr(module, "FILTER_BITS", 7)  # nearly every phrase shares a bit with a proposal
    monkeypatch.setattr(module, "REPORTED", 3)
    rows = made_up(4, 100)
    got = collocations(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected(rows, 3))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_counts_do_not_overflow(spark):
    score = module._score(*(module.F.lit(n) for n in (10**12, 2 * 10**12, 10**12)))
    assert spark.range(1).select(score).first()[0] == 500000


def test_matches_a_count_of_stored_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("lang", "text").collect()]
    assert sorted(tuple(r) for r in document_collocations(spark, small_dir).collect()) == sorted(expected(rows))
