"""Operators on single documents, against brute force over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import xxhash

from patronage.llm import decontamination, language, lines, simhash, tokens, toxicity
from patronage.sources import tables

ITEMS = [
    (1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"),
    (2, "one two three"),
    (3, None),
    (4, "..."),
    (5, "beta gamma delta epsilon zeta eta theta iota kappa lambda"),
    (5, "beta gamma delta epsilon zeta eta theta iota kappa lambda"),
]
TEXTS = [
    None,
    "",
    " \n\t ",
    "One, TWO; three and one two",
    "x alpha beta gamma delta epsilon zeta eta theta iota",
    "x Alpha beta gamma delta-epsilon zeta eta theta iota kappa y",
    "Beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu one two three one two three é",
    "word " * 3000 + "one two three",
]


def numbered(spark, texts, **more):
    """Rows with an id, a text and a column whose name operators might want for themselves."""
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {more.get('extra', 'words')} string")


def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def windows(item, size=10):
    words = decontamination.alphanumeric_words((item or "").encode())
    return [words[i : i + size] for i in range(max(1, len(words) - size + 1))] if words else []


def test_contamination_equals_brute_force(spark):
    docs = numbered(spark, TEXTS, extra="contamination")
    found = decontamination.find_contamination(docs, items(spark)).orderBy("doc_id").collect()
    for text, row in zip(TEXTS, found):
        words = decontamination.alphanumeric_words((text or "").encode())
        hit, names = set(), set()
        for name, item in ITEMS:
            for window in windows(item):
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        names.add(str(name))
        c = row.contamination
        assert (c.n_words, c.n_hit, c["items"]) == (len(words), len(hit), sorted(names))


def test_contamination_with_several_automata(spark, monkeypatch):
    docs = numbered(spark, TEXTS)
    whole = decontamination.find_contamination(docs, items(spark)).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 60)
    assert decontamination.find_contamination(docs, items(spark)).orderBy("doc_id").collect() == whole


def test_removal_leaves_no_passage_and_no_clean_text_changes(spark):
    texts = TEXTS + ["one two " * 2 + "and so on. One two three! Three remain here, as they should, to the end."]
    docs = numbered(spark, texts)
    cleaned = decontamination.remove_contamination(docs, items(spark))
    assert cleaned.columns == docs.columns
    left = {r.doc_id: r.text for r in cleaned.collect()}
    assert set(range(len(texts))) - set(left) == {5, 6}, "mostly contaminated documents go"
    assert all(left[i] == texts[i] for i in left), "short items aren't cut out"
    again = decontamination.find_contamination(cleaned, items(spark).where("item_id in (1, 5)"))
    assert again.where("contamination.n_hit > 0").isEmpty()
    none = items(spark).limit(0)
    assert decontamination.remove_contamination(docs, none).count() == len(texts)


def test_short_items_only_count_where_they_make_up_a_document(spark):
    tests = [(1, "Yes"), (2, "New York"), (3, "who wrote the first book"), (4, ITEMS[0][1])]
    clean = ["Yes", "New York, yes", "Yes, a clean text about New York and who wrote the first book of its kind", "one " * 20]
    texts = clean + ["Who wrote the first book? Yes", "yes " * 20 + ITEMS[0][1]]
    left = decontamination.remove_contamination(numbered(spark, texts), spark.createDataFrame(tests, "item_id long, text string"))
    assert [r.text for r in left.orderBy("doc_id").collect()] == clean + ["yes " * 20]


def test_removal_is_the_same_with_several_automata(spark, monkeypatch):
    passages = [[f"{name}{i}" for i in range(12)] for name in ("red", "blue", "green", "grey", "pink", "gold")]
    tests = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string")
    own = [f"own{i}" for i in range(60)]
    texts = [" ".join(own[:48] + sum(passages, []))]  # three fifths of it are known, but no half to one part
    for outer in passages:
        for inner in passages:
            texts.append(" ".join(own + outer[:6] + inner + outer[6:]))
    docs = numbered(spark, texts)
    whole = decontamination.remove_contamination(docs, tests).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 60)
    assert decontamination.remove_contamination(docs, tests).orderBy("doc_id").collect() == whole
    assert [r.doc_id for r in whole] == list(range(1, 37))
    assert {tuple(r.text.split()) for r in whole} == {tuple(own)}


def test_fingerprint_bits_are_majorities():
    text = "The quick brown Fox\tjumps over the quick brown fox\njumps over é"
    words = text.lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text.encode(), 4) % 2**64 == expected
    assert simhash.simhash(b"a B", 4) % 2**64 == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.simhash(None, 4) == simhash.simhash(b" \n", 4) == 0


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_the_library(spark, model_file, small):
    texts = ["a  b \n c\n\nd ", "<s>x</s><0x0A>\x00▁▁x", "中文字 ﬁ \r\n👩‍👧", "\n", "x" * 500, " " * 90, "ab" * 4000]
    texts += [r.text for r in tables.read_table(spark, small, "documents").limit(60).collect()]
    counted = tokens.with_token_counts(numbered(spark, [None, "", *texts], extra="n_tokens"), model_file)
    found = [r.n_tokens for r in counted.orderBy("doc_id").collect()]
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert found == [0, 0, *map(len, library.encode(texts))]


def test_remembered_words_are_bounded(monkeypatch):
    # texts made up for the test: lines without spaces, and many different short words
    monkeypatch.setattr(tokens, "_REMEMBERED", 50_000)
    words = tokens.WordCounts({"ab": 1.0, "▁a": 2.0})
    fresh = lambda text: tokens.WordCounts(words.ranks).of(text)
    for i in range(300):
        text = "\n".join(f"{i}中文" * 30 + "ab" * j for j in range(3)) + f" ab{i} x{i} ab"
        assert words.of(text) == fresh(text)
        assert sum(map(len, words)) < 50_000 and max(map(len, words)) <= tokens._LONGEST
    assert tokens._known_words(words.ranks) is tokens._known_words(words.ranks)
    assert tokens._known_words({}) is not tokens._known_words(words.ranks)


def expected_lines(rows, min_chars, min_docs):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(low)
    counts, last = Counter(), {}
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            counts[k] += 1
            last[k] = max(last.get(k, -1), i)
    repeated = {k for k, n in counts.items() if n >= min_docs and len(k) >= min_chars}
    out = {}
    for i, text in rows:
        kept = [x for x in (text or "").split("\n") if key(x) not in repeated or last[key(x)] == i]
        out[i] = (len((text or "").split("\n")), "\n".join(kept))
    return out


@pytest.mark.parametrize("shard_lines", [1_000_000, 1])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, shard_lines):
    monkeypatch.setattr(lines, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(lines, "SHARDS_AT_ONCE", 2)
    monkeypatch.setattr(lines, "LOOKED_UP", 3)
    texts = ["Shared Line é\nown %d\n  shared line é\t\nshort" % i for i in range(4)]
    texts += [None, "", "\n", "short\nShared line É", "another one shared\nshared line é", "another one shared"] * 2
    found = lines.drop_repeated_lines(numbered(spark, texts, extra="lines"), min_chars=8, min_docs=2).collect()
    expected = expected_lines(list(enumerate(texts)), 8, 2)
    for r in found:
        assert (r.lines.n_lines, r.text or "") == expected[r.doc_id]
        assert r.lines.n_dropped == r.lines.n_lines - len((r.text or "").split("\n")) or not r.text
    assert len(found) == len(texts)
    assert lines.drop_repeated_lines(numbered(spark, texts).limit(0)).isEmpty()


def test_repeated_lines_of_the_tables(spark, small):
    rows = [(r.doc_id, r.text) for r in tables.read_table(spark, small, "documents").collect()]
    expected = expected_lines(rows, 40, 5)
    for r in lines.document_lines(spark, small).collect():
        count, text = expected[r.doc_id]
        assert (r.n_lines, r.kept_sha256) == (count, hashlib.sha256(text.encode()).hexdigest())


def test_toxicity_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = tables.read_table(spark, root, "labels")
    scored = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id")
    counts = Counter((r.predicted, r.toxic) for r in scored.select("predicted", "toxic").collect())
    assert counts[1, 1] / (counts[1, 1] + counts[1, 0]) > 0.9
    assert counts[1, 1] / (counts[1, 1] + counts[0, 1]) > 0.85


def test_toxicity_names_the_sentence(spark):
    # texts made up for the test
    texts = ["All is fine. You grobble! The end.", "All is fine. The end."] * 60 + [None, ""]
    docs = numbered(spark, texts, extra="label")
    marks = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(120)] + [(None, 1), (121, None)], "doc_id long, toxic int")
    found = toxicity.with_toxicity(docs, toxicity.learn_toxicity(docs, marks)).orderBy("doc_id").collect()
    assert found[0].toxicity.score > 0.9 and found[0].toxicity.sentences == ["You grobble"]
    assert all(r.toxicity.score < 0.1 and not r.toxicity.sentences for r in (found[1], found[120], found[121]))
    nothing = toxicity.learn_toxicity(docs, marks.limit(0))
    assert {r.toxicity.score for r in toxicity.with_toxicity(docs, nothing).collect()} == {0.0}


def test_language_on_held_out_documents(spark, odd):
    langs = tables.read_table(spark, odd, "documents").select("doc_id", "lang")
    found = language.document_languages(spark, odd).join(langs, "doc_id").where("held_out and lang is not null")
    rows = [r for r in found.collect() if r.lang_pred != language.UNKNOWN]
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_language_of_texts_without_letters_is_unknown(spark):
    docs = numbered(spark, [None, "", "123 ... \n", "the cat", "Ж"], extra="lang")
    profiles = language.learn_languages(docs)
    found = language.with_language(docs, profiles).orderBy("doc_id").collect()
    assert [r.predicted_language.language for r in found] == ["und", "und", "und", "kept", "kept"]
    none = language.learn_languages(docs.limit(0))
    assert {r.predicted_language.language for r in language.with_language(docs, none).collect()} == {"und"}
