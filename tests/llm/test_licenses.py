"""Mentions against a plain search, and templates with their markup."""

from __future__ import annotations

import re

import pyarrow as pa

from ledgerwatch.llm.licenses import PHRASES, TEMPLATES, compile_template, matched_share, scan_licenses
from ledgerwatch.llm.words import WORD_CHARACTERS, hash_words


def share(markup, text):
    return matched_share(compile_template(markup), hash_words(pa.array([text]), WORD_CHARACTERS)[0])


def test_markup():
    markup = "Copyright <<3>> by [[the [[great]] house of]] Owners, all rights reserved"
    for text in ("copyright by OWNERS all rights reserved", "Copyright (c) 2020, Ann by owners. All rights reserved!",
                 "copyright 1 2 3 by the house of owners all rights reserved and more",
                 "copyright by the great house of owners all rights reserved"):
        assert share(markup, text) == 1.0
    assert share(markup, "copyright 1 2 3 4 by owners all rights reserved") < 1
    assert share(markup, "copyright by the owners all rights reserved") < 1
    assert share(markup, "copyright by owners all rights kept") == 5 / 6


def test_every_template_accepts_its_own_wording(spark, documents):
    plain = [re.sub(r"<<\d+>>|\[\[|\]\]", " ", t) for _, t in TEMPLATES]
    out = scan_licenses(documents([(k, "x " + t) for k, t in enumerate(plain)])).collect()
    assert all(label in r.labels.split(",") and r.score == 1
               for r in out for k, (label, _) in enumerate(TEMPLATES) if r.doc_id == k)


def test_mentions_match_plain_search(spark, documents):
    texts = ["The MIT license, the Mit-License and a general PUBLIC license. MIT", None, "", "...", "license mit license mit",
             "apache", "license", "É mit license é", "word " * 50000 + "apache license", "mit\nlicense general public",
             "license 9 mit license", "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, texts[0])]
    expected = []
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                 if words[k:k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in found]
        expected.append((i, len(words), len(at), min(at, default=None), max(at, default=None),
                         ",".join(sorted({label for _, label in found}))))
    out = scan_licenses(documents(rows)).collect()
    assert sorted((tuple(r)[:6] for r in out), key=str) == sorted(expected, key=str)
    assert {r.doc_id: r.labels for r in out}[11] == "apache,apache-2.0"
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} for r in out)
    assert scan_licenses(documents([])).count() == 0
