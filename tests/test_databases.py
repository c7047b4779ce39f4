"""Repeatable database loads, in an embedded database and over small files made up for the tests."""

from __future__ import annotations

import pytest
from patronage.sources import files

DDL = """
CREATE TABLE ratings (id INT, stars DECIMAL(3,1), note VARCHAR(5), rated_at TIMESTAMP);
CREATE TABLE IF NOT EXISTS notes (body CLOB, author VARCHAR(40));
"""


def written(tmp_path, name, body):
    (tmp_path / name).write_bytes(body.encode("latin-1"))
    return str(tmp_path / name)


def test_broken_records_are_reported(spark, tmp_path):
    path = written(tmp_path, "broken.csv", "a,b,c\n1,hello, good,r1\n2,x,y\n3,x\n")
    for read in (files.read_csv, files.read_csv_lenient_utf8):
        found = {r.a: r.broken for r in read(spark, path, broken="broken").collect()}
        assert found == {"1": "1,hello, good,r1", "2": None, "3": "3,x"}
        assert read(spark, path).columns == ["a", "b", "c"]
