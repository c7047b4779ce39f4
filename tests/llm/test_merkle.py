"""Manifest proofs, against a plain construction of the same trees over small tables made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from patronage.llm import merkle


def digest(*values):
    texts = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    return sha256("".join(texts).encode()).hexdigest()


def roll_up(nodes):
    """The top of a tree and for each node the siblings of its path, level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for leaf in members[at]:
                    paths[leaf].append("".join(nodes[j] for j in run if j != at))
        members = [[leaf for at in run for leaf in members[at]] for run in runs]
        nodes = [sha256("".join(nodes[j] for j in run).encode()).hexdigest() for run in runs]
    return nodes[0], paths


def expected_manifest(rows):
    """For each row (doc_id, source, lang, n_chars, text, received) its leaf, subroot, root and proof digest."""
    groups = {}
    for row in rows:
        groups.setdefault(b"" if row[2] is None else b"=" + row[2].encode(), []).append((row[0], digest(*row[:5])))
    trees = [(sorted(groups[g]), *roll_up([leaf for _, leaf in sorted(groups[g])])) for g in sorted(groups)]
    root, above = roll_up([top for _, top, _ in trees])
    return {
        doc_id: (leaf, top, root, sha256("".join(path + over).encode()).hexdigest())
        for (leaves, top, paths), over in zip(trees, above)
        for (doc_id, leaf), path in zip(leaves, paths)
    }


@pytest.mark.parametrize("sizes", [[1], [8], [9, 1], [1, 7, 8, 9, 63, 64, 65, 2, 1, 5], [600, 3], [0]])
@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_a_plain_construction(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows, langs = [], [None, "", "é", "zz", "a", "b", "ab", "A", "=", "~"]
    for lang, size in zip(langs, sizes):
        for i in range(size):
            text = None if i % 5 == 4 else f"Text {i} é"
            received = text and text.lower() if i % 3 == 0 else text
            rows.append((len(rows) * 7 % 1009, None if i % 4 == 3 else "web", lang, i, text, received))
    schema = "doc_id long, source string, lang string, n_chars int, text string, received_text string"
    found = merkle.checked_copies(spark.createDataFrame(rows, schema)).collect()
    expected = expected_manifest(rows) if rows else {}
    assert len(found) == len(rows)
    same = {row[0]: row[4] == row[5] for row in rows}
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == expected[r.doc_id]
        assert r.verified == same[r.doc_id] == (r.folded_root == r.root)


def test_all_columns_stay_and_repeated_rows_count(spark):
    rows = [(None, "x", "kept"), (None, "x", "kept"), (None, "y", None), (3, None, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size string").withColumn("digest", merkle.row_digest("size"))
    proved = merkle.with_proofs(docs)
    assert proved.columns == [*docs.columns, "proof"]
    assert sorted(map(repr, proved.select(*docs.columns).collect())) == sorted(map(repr, docs.collect()))
    assert proved.where(merkle.fold(F.col("digest"), F.col("proof.path")) != F.col("proof.root")).isEmpty()
