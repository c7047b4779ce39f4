"""The quality classifier, on held-out labels and on small texts made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np

from patronage.llm import quality
from patronage.sources import tables


def test_quality_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = tables.read_table(spark, root, "labels").where("quality is not null").withColumnRenamed("quality", "label")
    scored = quality.document_quality(spark, root).where("held_out").join(labels, "doc_id")
    counts = Counter((r.predicted, r.label) for r in scored.select("predicted", "label").collect())
    assert counts[1, 1] / (counts[1, 1] + counts[0, 1]) > 0.98, "good documents pass"
    assert counts[0, 0] / (counts[0, 0] + counts[1, 0]) > 0.9, "bad documents don't"


def test_every_document_of_odd_tables_has_a_score(spark, odd):
    docs = tables.read_table(spark, odd, "documents")
    found = quality.document_quality(spark, odd)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = found.collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_quality_is_learned_from_words_and_pairs(spark):
    texts = ["a calm and clear text", "buy now !!! buy now !!!"] * 60 + [None, "", " \n", "buy now !!!", "calm and clear " * 9000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    marks = [(i, int(i % 2 == 0)) for i in range(120)] + [(None, 1), (121, None)]
    marks = spark.createDataFrame(marks, "doc_id long, quality int")
    model = quality.learn_quality(docs, marks)
    scored = quality.with_quality(docs, model, output="label")
    assert scored.columns == docs.columns
    scores = [r.label for r in scored.orderBy("doc_id").collect()]
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[123] < 0.1 and scores[124] > 0.9
    assert scores[120] == scores[121] == scores[122], "texts without words have no evidence"
    again = quality.learn_quality(docs.repartition(5), marks)
    assert np.array_equal(again.weights, model.weights), "the order of the rows doesn't matter"
    assert quality.with_quality(docs.limit(0), model).isEmpty()
    nothing = quality.learn_quality(docs, marks.limit(0))
    assert {r.quality for r in quality.with_quality(docs, nothing).collect()} == {0.5}


def test_a_repeated_word_is_told_by_its_repetition():
    once, twice = (set(quality.word_features(text)) for text in (b"river river river", b"stone stone stone"))
    assert len(once & twice) >= 2
