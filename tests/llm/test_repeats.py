"""Runs of repeated words, against brute force over small texts made up for the tests."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from patronage.llm import repeats


def runs_by_force(words, min_words, min_periods):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i < len(words) and words[i] == words[i - period]:
                continue
            if i - start >= max(min_words, min_periods * period):
                found.setdefault((start, i - start), period)
            start = i - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = np.random.default_rng(11)
    texts = [None, "", " \n\t", "a", "a " * 5, "a " * 6, "a b " * 4, "a b\t" * 3 + "a", "A a " * 9, "é\x0bè\x0c" * 7]
    for letters in (1, 2, 3, 8):
        for size in (12, 40, 160):
            texts += [" ".join(f"w{i}" for i in rng.integers(0, letters, size)) for _ in range(6)]
    for period in (3, 7, 8, 9, 15, 16, 17, 33, 64):
        for periods in (3.9, 4, 4.1, 6.5):
            unit = [f"u{i}" for i in rng.integers(0, max(2, period // 2), period)]
            own = [f"o{i}" for i in rng.integers(0, 9, 20)]
            texts.append(" ".join(own + (unit * 7)[: int(period * periods)] + own + own))
    nested = ("x y " * 5 + "z ") * 5
    return texts + [nested, "k " + nested * 2, "word " * 3000 + "end", "one two three " * 40 + "two three " * 40]


@pytest.mark.parametrize("batch_words", [500_000, 100])
def test_runs_equal_brute_force(spark, monkeypatch, batch_words):
    monkeypatch.setattr(repeats, "_BATCH_WORDS", batch_words)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    search = repeats._searcher(6, 4)
    found = docs.coalesce(1).select("doc_id", "runs", search(repeats.utf8("text")).alias("repeats")).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        words = (text or "").split()
        expected = runs_by_force(words, 6, 4)
        assert [tuple(r) for r in row.repeats.runs] == expected, text
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert row.repeats.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_shorter_runs_can_be_asked_for(spark):
    texts = [t for t in made_up_texts() if t and len(t) < 1000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = repeats.with_repeats(docs, min_words=2, min_periods=2).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        assert [tuple(r) for r in row.repeats.runs] == runs_by_force(text.split(), 2, 2), text


def test_summary_names_the_strongest_run(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    found = repeats.repeat_summary(docs)
    assert found.columns == [
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"
    ]
    for text, row in zip(texts, found.orderBy("doc_id").collect()):
        runs = runs_by_force((text or "").split(), 6, 4)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (None if not runs else 1000 * best[1] // best[2])
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert repeats.repeat_summary(docs.limit(0)).isEmpty()
