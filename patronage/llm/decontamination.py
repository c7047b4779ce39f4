"""Removing benchmark passages from training text.

The words of all test items form one suffix automaton.  Documents stream
through it word by word; at each word the automaton knows the longest run of
preceding words that occurs in some item.  Where that run reaches the window
length, its words are contaminated.  A word that no item contains resets the
run, so only stretches of known words are streamed at all.
"""

from __future__ import annotations

import math
import re
from array import array
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.words import alphanumeric_words, utf8
from patronage.sources import tables

#: Test-item text held by one automaton while it is built.  A larger item set is dealt over several automata.
ITEM_BYTES = 2_000_000
#: Words from which an item shorter than a window counts towards what is known of a document, when passages are removed.
SHORT_ITEM = 5

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<first:int,end:int>>>"
_FOUND_ARROW = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32()})),
    }
)


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items, kept in flat sorted arrays.

    A window is ``window`` consecutive words of an item, or a whole item that
    has fewer.  Items without words have no window.  Words are numbered by
    ``numbers``, which may number words of other automata, too.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int, numbers: dict[bytes, int]):
        step: list[dict[int, int]] = [{}]
        link, length = [-1], [0]

        def add(longest: int, steps: dict[int, int], shorter: int) -> int:
            length.append(longest)
            step.append(steps)
            link.append(shorter)
            return len(length) - 1

        def exact(at: int, word: int) -> int:
            """The state whose longest run is that of ``at`` plus ``word``, split off if need be."""
            to = step[at][word]
            if length[to] == length[at] + 1:
                return to
            part = add(length[at] + 1, dict(step[to]), link[to])
            link[to] = part
            while at >= 0 and step[at].get(word) == to:
                step[at][word] = part
                at = link[at]
            return part

        def extend(last: int, word: int) -> int:
            if word in step[last]:
                return exact(last, word)
            new, at = add(length[last] + 1, {}, 0), last
            while at >= 0 and word not in step[at]:
                step[at][word] = new
                at = link[at]
            if at >= 0:
                link[new] = exact(at, word)
            return new

        numbered = [(name, [numbers.setdefault(w, len(numbers)) for w in words]) for name, words in items if words]
        for _, words in numbered:
            state = 0
            for word in words:
                state = extend(state, word)
        self.link, self.length = array("i", link), array("i", length)
        counts = np.fromiter(map(len, step), np.int64, len(step))
        keys = np.repeat(np.arange(len(step)) << 32, counts)
        keys += np.fromiter(chain.from_iterable(step), np.int64, keys.size)
        targets = np.fromiter(chain.from_iterable(s.values() for s in step), np.int32, keys.size)
        del step
        order = np.argsort(keys)
        #: state and word of each step, in order, and the states that the steps lead to
        self.steps, self.targets = array("q", keys[order].tobytes()), array("i", targets[order].tobytes())
        #: whether each word is in an item
        self.known = np.zeros(len(numbers) + 1, dtype=bool)
        self.known[np.fromiter((w for _, words in numbered for w in words), np.int64)] = True
        self.names = [name for name, _ in numbered]
        windows, owners = array("q"), array("i")
        for owner, (_, words) in enumerate(numbered):
            size, state = min(len(words), window), 0
            for i, word in enumerate(words, 1):
                state = self._next(state, word)
                if i >= size:
                    windows.append(self._holder(state, size) << 32 | size)
                    owners.append(owner)
        order = np.lexsort((owners, windows))
        #: state and length of each window, in order, and the items that have it
        self.windows = array("q", np.asarray(windows)[order].tobytes())
        self.owners = array("i", np.asarray(owners)[order].tobytes())
        self.sizes = sorted({min(len(words), window) for _, words in numbered})

    def _next(self, state: int, word: int) -> int:
        """The state after one more word, or -1."""
        key = state << 32 | word
        at = bisect_left(self.steps, key)
        return self.targets[at] if at < len(self.steps) and self.steps[at] == key else -1

    def _holder(self, state: int, size: int) -> int:
        """The state that stands for the last ``size`` words of ``state``'s runs."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def search(self, words: np.ndarray, least: int = 1) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by windows, in order and not overlapping, and the items they belong to.

        ``words`` has the words' numbers, -1 for those without one.  Windows of
        fewer than ``least`` words are passed over.
        """
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        sizes = [size for size in self.sizes if size >= least]
        if not sizes or len(words) < sizes[0]:
            return spans, found
        known = np.zeros(len(words) + 2, dtype=np.int8)
        # the last place of self.known is no word's, so it stands for all unknown ones
        known[1:-1] = self.known[np.where(words < len(self.known) - 1, words, -1)]
        edges = np.flatnonzero(np.diff(known)).reshape(-1, 2)
        for first, end in edges[edges[:, 1] - edges[:, 0] >= sizes[0]].tolist():
            state = run = 0
            for i, word in enumerate(words[first:end].tolist(), first + 1):
                while (to := self._next(state, word)) < 0:
                    state = self.link[state]
                    run = self.length[state]
                state, run = to, run + 1
                for size in sizes:
                    if size > run:
                        break
                    key = self._holder(state, size) << 32 | size
                    at = bisect_left(self.windows, key)
                    if at == len(self.windows) or self.windows[at] != key:
                        continue
                    found.update(self.names[o] for o in self.owners[at : bisect_right(self.windows, key, at)])
                    start = i - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i))
        return spans, found


@dataclass
class ItemSearch:
    """All test items: their words' numbers and one automaton for each part of them.

    Tasks hold them whole, in about ten times the memory that the items' text takes.
    """

    numbers: Broadcast[dict[bytes, int]]
    parts: list[Broadcast[ItemAutomaton]]

    def find(self, body: bytes | None, least: int = 1) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Words of a text, and the ranges and items found by any part."""
        known = self.numbers.value
        words = alphanumeric_words(body)
        numbered = np.fromiter((known.get(w, -1) for w in words), np.int64, len(words))
        results = [part.value.search(numbered, least) for part in self.parts]
        return len(words), _union([span for spans, _ in results for span in spans]), set().union(*(names for _, names in results))


def _item_search(items: DataFrame, item_id: str, item_text: str, window: int) -> ItemSearch:
    """Build the automata one at a time, so that the driver never holds more than one."""
    context = items.sparkSession.sparkContext
    items = items.select(F.col(item_id).cast("string").alias("name"), utf8(item_text).alias("body"))
    size = items.agg(F.sum(F.length("body"))).first()[0] or 0
    count = max(1, math.ceil(size / ITEM_BYTES))
    items = items.withColumn("part", F.pmod(F.xxhash64("name", "body"), F.lit(count)))
    items = items.repartitionByRange("part").sortWithinPartitions("part").checkpoint() if count > 1 else items
    numbers: dict[bytes, int] = {}
    parts = []
    for _, rows in groupby(items.toLocalIterator(), key=lambda r: r.part):
        parts.append(context.broadcast(ItemAutomaton([(r.name or "", alphanumeric_words(r.body)) for r in rows], window, numbers)))
    return ItemSearch(context.broadcast(numbers), parts)


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _searcher(items: ItemSearch):
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for body in texts.to_pylist():
            n_words, spans, names = items.find(body)
            out.append(
                {
                    "n_words": n_words,
                    "n_hit": sum(end - first for first, end in spans),
                    "items": sorted(names),
                    "spans": [{"first": first, "end": end} for first, end in spans],
                }
            )
        return pa.array(out, type=_FOUND_ARROW)

    return search


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    output: str = "contamination",
) -> DataFrame:
    """Add to each document what test items it contains.

    ``output`` is a struct: ``n_words``, ``n_hit`` (words inside an occurrence
    of a window), ``items`` (names of the items concerned, sorted as text) and
    ``spans`` (word ranges, end excluded).  Null and empty texts have no words
    and no hits, and without items there are none.  Repeated items count under
    each of their names.
    """
    return docs.withColumn(output, _searcher(_item_search(items, item_id, item_text, window))(utf8(text)))


def cut_words(body: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``body`` without the words in ``spans`` and what stands between them."""
    at = [m.span() for m in _WORD.finditer(body)]
    ends = [0, *chain.from_iterable((at[first][0], at[end - 1][1]) for first, end in spans), len(body)]
    return b"".join(body[a:b] for a, b in zip(ends[::2], ends[1::2]))


def _cleaner(items: ItemSearch, window: int, max_share: float):
    @F.arrow_udf("struct<cut:string,drop:boolean>")
    def clean(texts: pa.Array) -> pa.Array:
        cuts, drops = [], []
        for body in texts.to_pylist():
            cut, drop = None, False
            n_words, spans, _ = items.find(body, min(SHORT_ITEM, window))
            if sum(end - first for first, end in spans) > max_share * n_words:
                spans, drop = [], True
            elif spans:
                _, spans, _ = items.find(body, window)
            while spans:
                body = cut = cut_words(body, spans)
                _, spans, _ = items.find(body, window)
            cuts.append(None if cut is None else cut.decode())
            drops.append(drop)
        return pa.StructArray.from_arrays([pa.array(cuts, pa.string()), pa.array(drops)], ["cut", "drop"])

    return clean.asNondeterministic()


def remove_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    max_share: float = 0.5,
) -> DataFrame:
    """Cut test-item passages out of the documents.

    Every span of ``window`` or more words that stands in an item is removed,
    again until none is left, as a cut can bring two halves together.  A
    document of whose words more than ``max_share`` are contaminated is dropped
    whole.  Whole items of fewer words count for that from ``SHORT_ITEM`` words
    on, but are never cut out, as they are common phrases in other texts.
    Other documents, null and empty texts among them, stay unchanged.
    """
    result = F.col("__cleaned")
    cleaned = docs.withColumn("__cleaned", _cleaner(_item_search(items, item_id, item_text, window), window, max_share)(utf8(text))).where(~result["drop"])
    return cleaned.withColumn(text, F.coalesce(result["cut"], F.col(text))).select(*docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document's text stands in the benchmark, and in which items."""
    found = find_contamination(
        tables.read_table(spark, root, "documents").select("doc_id", "text"),
        tables.read_table(spark, root, "benchmark"),
    )
    c = F.col("contamination")
    return found.select(
        "doc_id",
        c["n_words"].alias("n_words"),
        c["n_hit"].alias("n_hit"),
        F.size(c["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", c["items"]), 256).alias("items_sha256"),
        (c["n_hit"] > 0).alias("contaminated"),
    )
