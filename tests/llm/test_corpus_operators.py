"""Operators that compare or arrange documents, against brute force over small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patronage.llm import components, mixing, search, sharding, simhash, urls
from patronage.sources import tables


def roots_of(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_component_roots(spark):
    rng = np.random.default_rng(7)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 150, (100, 2))] + [(i, i + 1) for i in range(200, 240)] + [(5, 5)]
    found = components.component_roots(spark.createDataFrame(links, "a long, b long"))
    expected = roots_of([(a, b) for a, b in links if a != b])
    assert {r.node: r.root for r in found.collect()} == expected
    assert components.component_roots(spark.createDataFrame([], "a long, b long")).isEmpty()


@pytest.mark.parametrize("short_run, many", [(32, 10**9), (2, 10**9), (32, 10), (2, 10)])
def test_near_fingerprints_join_all_within_reach(spark, monkeypatch, short_run, many):
    monkeypatch.setattr(simhash, "_SHORT_RUN", short_run)
    monkeypatch.setattr(simhash, "_MANY", many)
    rng = np.random.default_rng(3)
    prints = set(rng.integers(-(2**63), 2**63 - 1, 40).tolist()) | {0}
    for start in list(prints)[:20]:
        for flips in range(1, 7):
            bits = rng.choice(64, flips, replace=False)
            value = (start % 2**64) ^ sum(1 << int(b) for b in bits)
            prints.add(value - 2**64 if value >> 63 else value)
    prints = sorted(prints)
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= 4]
    found = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), 4).collect()
    assert {tuple(sorted(r)) for r in found} <= set(near)
    assert roots_of(found) == roots_of(near)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(7, long, 1), (3, long + " more", 2), (5, "something else", 3), (5, "something else", 3), (9, None, 4), (8, "", 5)]
    docs = spark.createDataFrame(rows + [(None, "without id", 6)], "doc_id long, text string, print long")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["print"] for r in kept.collect()) == [2, 3, 5, 6]
    assert simhash.keep_one_of_each_group(docs.limit(0)).isEmpty()


def test_documents_of_different_groups_stay_whatever_their_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in ("river", "stone", "cloud"))
    rows = [(None, one), (None, two), (None, two), (4, one + " too"), (5, two + " x"), (5, three), (5, three), (6, three)]
    rows += [(None, "quite another text"), (None, "quite another text"), (None, None), (4, "a short note")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = simhash.near_duplicates(docs, max_bits=12).select("component_print").distinct().count()
    kept = [tuple(r) for r in simhash.keep_one_of_each_group(docs, max_bits=12).collect()]
    assert len(kept) == groups == 6
    assert {(4, one + " too"), (5, two + " x"), (5, three), (None, "quite another text"), (None, None), (4, "a short note")} == set(kept)


def test_search_leaves_out_blocks_that_cannot_matter():
    rng = np.random.default_rng(2)
    groups = np.repeat(np.eye(8, dtype=np.int64) * 100, search.BLOCK * 4, axis=0)
    vectors = groups + rng.integers(0, 5, groups.shape)
    index = search.BlockIndex(np.arange(len(vectors)), vectors)
    query = np.array([[90, 0, 0, 0, 0, 0, 0, 1]])
    expected = index.search(np.array([-1]), query, 3)
    far = index.bounds(query)[0] < expected[2].min()
    assert far.mean() > 0.7
    index.vectors[far] = 10**6  # would win if it were looked at
    assert all(np.array_equal(a, b) for a, b in zip(index.search(np.array([-1]), query, 3), expected))


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "ELEMENTS", 400)
    monkeypatch.setattr(search, "QUERIES", 7)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (200, 6))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (None, [1] * 6), (901, [1, None, 1, 1, 1, 1]), (902, [3, 4]), (903, [1, 1])]
    docs = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    found = search.top_k(docs.where("id % 9 = 0 or id = 902"), docs, 4)
    expected = {(902, 1, 903, 7)}
    for q in range(0, 200, 9):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(200) if i != q), key=lambda i: (-scores[i], i))[:4]
        expected |= {(q, n, i, int(scores[i])) for n, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert search.top_k(docs.limit(0), docs, 4).isEmpty()


def test_vectors_in_steps(spark):
    docs = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([None],), (None,), ([float("-inf")],)], "v array<float>")
    assert [r[0] for r in docs.select(search.in_steps("v", 256)).collect()] == [[128, -1], None, None, None, None]


def test_longest_url_rule_wins(spark):
    cases = {
        "https://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://blog.example.com/en/": ("blog.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com?u=http://b.net/es/": ("a.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, template string")
    found = urls.judge_urls(pages, urls.LANGUAGE_SECTION_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(cases.values())
    assert urls.judge_urls(pages.limit(0), urls.LANGUAGE_SECTION_RULES).isEmpty()


def test_templates_of_blocked_urls_are_rejected(spark):
    blocked = [(f"shop.org", f"/ads/{i}", True) for i in range(40)] + [("shop.org", f"/news/{i}", False) for i in range(40)]
    docs = spark.createDataFrame(blocked + [("shop.org", "/ads/x", None)], "host string, path string, blocked boolean")
    found = {r.path: r.template for r in urls.path_templates(docs).collect()}
    assert found["/ads/3"] == found["/ads/x"] == "/ads/*" and found["/news/3"] == "/news/*"
    pages = spark.createDataFrame([(i, f"http://a.org/x/{i}") for i in range(50)] + [(99, "http://a.org/x/y")], "page_id long, url string")
    rules = {f"org/x/{i}": "block" for i in range(50)}
    assert urls.judge_urls(pages, rules).where("page_id = 99").first().verdict == "block"


def test_small_sections_of_a_large_host_are_judged_by_their_own_labels(spark):
    rules = {"net/es/": "block", "net/fr/": "block", "org/ads/a": "block", "org/news/": "allow"}
    paths = [f"a.net/{part}/{i}" for part in ("es", "fr") for i in range(1000)]
    paths += [f"a.net/part{part}/{i}" for part in range(30) for i in range(100)]
    paths += [f"b.org/news/{i}" for i in range(3000)] + [f"b.org/ads/a{i}" for i in range(60)] + ["b.org/ads/other"]
    pages = spark.createDataFrame([(i, f"http://{p}") for i, p in enumerate(paths)], "page_id long, url string")
    blocked = {r.host + r.path for r in urls.judge_urls(pages, rules).where("verdict = 'block'").collect()}
    assert blocked == {p for p in paths if p.startswith(("a.net/es/", "a.net/fr/", "b.org/ads/"))}


def test_templates_reach_to_the_end_of_deep_paths(spark):
    rows = [("a.org", f"/a/b/c/{part}/{i}", part == "ads") for part in ("ads", "news") for i in range(40)]
    rows += [("a.org", "/a/b/c/ads/x/y", None), ("b.org", "/1/2/3/4/5/", None), ("b.org", "", None), ("b.org", "/", None)]
    docs = spark.createDataFrame(rows, "host string, path string, blocked boolean")
    found = {(r.host, r.path): r.template for r in urls.path_templates(docs).collect()}
    assert len(found) == len(rows)
    assert found["a.org", "/a/b/c/ads/1"].endswith("/ads/*") and found["a.org", "/a/b/c/news/1"].endswith("/news/*")
    assert found["a.org", "/a/b/c/ads/x/y"].endswith("/ads/*/*")
    assert [found["b.org", p] for p in ("/1/2/3/4/5/", "", "/")] == ["/*/*/*/*/*/*", "", "/*"]


def test_blocked_urls_of_one_host_say_nothing_about_others(spark):
    paths = [f"bad.org/p{i}" for i in range(10)] + [f"site{i % 20}.org/page{i}/x{i}" for i in range(400)]
    paths += [f"a.net/{part}/{i}" for part in ("es", "fr", "de", "en") for i in range(4)] + ["b.net/es/1", "b.net/es/2", "b.net/es/3", "b.net/de/1"]
    pages = spark.createDataFrame([(i, f"http://{p}") for i, p in enumerate(paths)], "page_id long, url string")
    found = urls.judge_urls(pages, {"bad.org/": "block", "net/es/": "block", "net/fr/": "block"})
    blocked = {r.host + r.path for r in found.where("verdict = 'block'").collect()}
    assert blocked == {p for p in paths if p.startswith("bad.org") or "/es/" in p or "/fr/" in p}


def test_long_paths_are_passed_at_once(spark):
    trap = "/again" * 500
    rows = [("a.org", trap, None)] * 6 + [("a.org", trap + f"/{i}", True) for i in range(9)] + [("b.org", trap, None)]
    docs = spark.createDataFrame(rows, "host string, path string, blocked boolean")
    found = {(r.host, r.path): r.template for r in urls.path_templates(docs).collect()}
    assert found["a.org", trap] == trap and found["a.org", trap + "/3"] == trap + "/*" and found["b.org", trap] == "/*" * 500


def check_shards(rows, sizes, tolerance):
    total, counts = [0] * 8, [[] for _ in range(8)]
    for row, size in zip(rows, sizes):
        total[row.shard] += size
        counts[row.shard].append(row.slot)
    assert all(sorted(c) == list(range(len(c))) for c in counts)
    assert max(total) - min(total) <= tolerance * sum(total) / 8 + 2 * max(sizes, default=0)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ["copy"] * 300 + [f"text {i} " * (i % 40) for i in range(600)] + [None, "", "twice", "twice"]
    docs = spark.createDataFrame([(i % 903, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    key, size = sharding.equal_texts_together("text", "doc_id"), sharding.text_size("text")
    rows = sharding.deal_into_shards(docs, key, size).collect()
    assert len(rows) == len(texts)
    check_shards(rows, [len((r.text or "").encode()) + 1 for r in rows], 0.02)
    alike = [{r.shard for r in rows if r.text == t} for t in ("copy", "twice")]
    assert [len(a) for a in alike] == [1, 1]
    assert sharding.deal_into_shards(docs.limit(0), key, size).isEmpty()


def test_a_group_larger_than_a_shard_is_split(spark):
    docs = spark.createDataFrame([(i, "copy") for i in range(2000)] + [(None, "copy")], "doc_id long, text string")
    rows = sharding.deal_into_shards(docs, sharding.equal_texts_together("text", "doc_id"), sharding.text_size("text")).collect()
    check_shards(rows, [5] * len(rows), 0.02)


@pytest.mark.parametrize("sources", [1, 3, 20, 201])
def test_every_prefix_of_the_schedule_keeps_the_weights(sources):
    rng = np.random.default_rng(sources)
    weights = rng.random(sources) + 0.02
    weights[0] = max(weights[1:].sum() / 2, 1)
    blocks = np.ceil(weights / weights.sum() * 12_000 * (1 + rng.random(sources))).astype(np.int64)
    ran, numbers = (np.concatenate(part) for part in zip(*mixing.schedule(blocks, weights)))
    whole = int((blocks / weights).min() * weights.sum())
    for source in range(sources):
        own = ran == source
        assert numbers[own].tolist() == list(range(blocks[source]))
        due = np.arange(1, whole + 1) * weights[source] / weights.sum()
        assert np.abs(np.cumsum(own[:whole]) - due).max() < 1 + 1e-6


def test_sources_that_run_out_leave_their_share_to_the_others():
    blocks, weights = np.array([100, 400, 800]), np.array([2.0, 1.0, 1.0])
    ran = np.concatenate([sources for sources, _ in mixing.schedule(blocks, weights)])
    assert np.abs(np.bincount(ran[:200]) - [100, 50, 50]).max() <= 1
    assert np.abs(np.bincount(ran[200:900]) - [0, 350, 350]).max() <= 1
    assert set(ran[901:]) == {2} and len(ran) == 1300


def test_mixed_documents_follow_the_weights(spark):
    rows = [(i, "big" if i % 4 else "small") for i in range(3000)] + [(5000, None), (None, "big"), (7, "big"), (7, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("lane", F.lit("x"))
    mixed = mixing.mix_sources(docs, weights={"big": 1.0, "small": 1.0, "absent": 3.0}, block_docs=10)
    assert mixed.columns == [*docs.columns, "mix"]
    found = mixed.orderBy("mix.position").collect()
    assert len(found) == len(rows) and len({r.mix.position for r in found}) == len(rows)
    first = [r.source for r in found[:1000]]
    assert abs(first.count("big") - first.count("small")) <= 20
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_every_source_has_a_weight_of_its_own(spark):
    names = [f"site{i}" for i in range(210)]
    rows = [(i, name) for name in names for i in range(10)] + [(i, "tiny") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mixing.mix_sources(docs, weights=dict.fromkeys(names, 1.0) | {"tiny": 100.0}, block_docs=1).collect()
    assert sorted(r.mix.slot for r in mixed) == list(range(len(rows)))
    for r in mixed:
        if r.source == "tiny":
            assert r.mix.slot < 25
        else:
            block = r.mix.block
            assert 210 * block + 8 * (block > 0) <= r.mix.slot < 210 * (block + 1) + 8


def test_pipeline_stages(spark, odd):
    docs = tables.read_table(spark, odd, "documents")
    columns = docs.columns
    shards = corpus_pipeline.run(spark, odd)
    assert shards.columns == [*columns, "slot", "shard"]
    rows = shards.select("doc_id", "text", "shard", "slot").collect()
    assert 0.6 * docs.count() < len(rows) < docs.count()
    assert len({r.doc_id for r in rows}) == len(rows)
    check_shards(rows, [len((r.text or "").encode()) + 1 for r in rows], 0.02)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, odd)
        assert empty.isEmpty()
