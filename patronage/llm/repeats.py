"""Finding stretches of a text that repeat over and over.

A run is a stretch of words with a period: words that far apart are equal.
The words of a text form a suffix automaton.  Then they are appended once more,
one by one, and each marks all suffixes that end with it, which are a path in
the tree of suffix links, with its own position.  Where a part of the path
carried the position of an earlier word, the longest suffix of that part ended
there before.  If it is long enough for the distance, the two occurrences make
a repetition, which is extended to a whole run.  A link-cut forest keeps the
parts of the path together, so marking takes few steps even in long runs.

Most texts have no run at all.  A run's words, and groups of words, all come
back within one period, so only stretches where they do are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.words import utf8

#: Words of texts that are looked through together.
_BATCH_WORDS = 500_000
#: Words of the groups whose return is awaited, for periods of at least as many.
_GROUP = 8

Run = tuple[int, int, int]


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of ``words``: link and longest length of each state, and the state of each prefix.

    State 0 is that of the empty word sequence.
    """
    step: list[dict[int, int]] = [{}]
    link, length, prefixes, last = [-1], [0], [], 0
    for word in words:
        new, at = len(step), last
        step.append({})
        length.append(length[last] + 1)
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at < 0:
            link.append(0)
        else:
            to = step[at][word]
            if length[to] == length[at] + 1:
                link.append(to)
            else:
                part = len(step)
                link.append(part)
                step.append(dict(step[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = part
                while at >= 0 and step[at].get(word) == to:
                    step[at][word] = part
                    at = link[at]
        last = new
        prefixes.append(new)
    return link, length, prefixes


class LastEnds:
    """Where the suffixes of each state ended last, kept for whole parts of paths (link-cut forest).

    Each part is a splay tree ordered by length, and its root holds the
    position that all its states share.
    """

    def __init__(self, link: list[int], length: list[int]):
        self.up = link[:]
        self.length = length
        self.shorter = [0] * len(link)
        self.longer = [0] * len(link)
        self.end = [-1] * len(link)

    def _lift(self, x: int) -> None:
        """Make ``x`` the root of its part."""
        up, shorter, longer = self.up, self.shorter, self.longer
        while True:
            p = up[x]
            if not p or (shorter[p] != x and longer[p] != x):
                return
            g = up[p]
            if g and (shorter[g] == p or longer[g] == p):
                self._turn(p if (shorter[g] == p) == (shorter[p] == x) else x)
            self._turn(x)

    def _turn(self, x: int) -> None:
        """Swap ``x`` with the node above it in its part."""
        up, shorter, longer = self.up, self.shorter, self.longer
        p = up[x]
        g = up[p]
        if shorter[p] == x:
            shorter[p] = moved = longer[x]
            longer[x] = p
        else:
            longer[p] = moved = shorter[x]
            shorter[x] = p
        if moved:
            up[moved] = p
        up[p], up[x] = x, g
        if g and shorter[g] == p:
            shorter[g] = x
        elif g and longer[g] == p:
            longer[g] = x
        else:
            self.end[x] = self.end[p]

    def mark(self, state: int, position: int) -> Iterator[tuple[int, int]]:
        """Let all suffixes of ``state`` end at ``position``; yields their former ends with the longest length."""
        below, x = 0, state
        while x:
            self._lift(x)
            former = self.end[x]
            if former >= 0:
                yield former, self.length[x]
            if self.longer[x]:
                self.end[self.longer[x]] = former
            self.longer[x] = below
            below, x = x, self.up[x]
        self.end[below] = position


def find_runs(words: list[bytes], first: int, end: int, min_words: int, min_periods: int) -> set[Run]:
    """Start, length and period of the runs that lie in ``words[first:end]``."""
    numbers: dict[bytes, int] = {}
    link, length, prefixes = suffix_links([numbers.setdefault(w, len(numbers)) for w in words[first:end]])
    ends = LastEnds(link, length)
    runs: set[Run] = set()
    reached: dict[int, int] = {}
    for i, state in enumerate(prefixes, first):
        for former, longest in ends.mark(state, i):
            period = i - former
            if longest < (min_periods - 1) * period or reached.get(period, -1) >= i:
                continue
            start, stop = i + 1 - longest - period, i + 1
            while start > 0 and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            reached[period] = stop - 1
            if stop - start >= min_words:
                runs.add((start, stop - start, period))
    return runs


def _since_last(keys: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each key the distance to the same key before it in its text, or a large number."""
    since = np.full(keys.size, np.iinfo(np.int64).max)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    since[order[1:][same]] = (order[1:] - order[:-1])[same]
    since[since > place] = np.iinfo(np.int64).max
    return since


def _suspects(hashed: list[np.ndarray], min_words: int, min_periods: int) -> list[tuple[int, int]]:
    """Stretches that hold all runs, numbered over all texts in a row; none reaches over two texts."""
    sizes = np.array([len(h) for h in hashed])
    keys = np.concatenate(hashed)
    begins = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(keys.size) - begins
    words, groups = _since_last(keys, place), None
    found = []
    period = 1  # periods from this one to below twice as many
    while period * min_periods <= sizes.max(initial=0):
        longest = 2 * period - 1
        least = max((min_periods - 1) * period, min_words - longest)
        since = words
        if period >= _GROUP:
            if groups is None:
                for size in (1, 2, 4):
                    keys = keys * np.int64(6364136223846793005 + 2 * size) + np.concatenate((np.zeros(size, np.int64), keys[:-size]))
                groups = _since_last(keys, place)
                groups[place < _GROUP - 1] = np.iinfo(np.int64).max
            since, least = groups, least - _GROUP + 1
        edges = np.flatnonzero(np.diff(since <= longest, prepend=False, append=False)).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= least]
        starts = np.maximum(edges[:, 0] - longest - _GROUP, begins[edges[:, 0]]) if edges.size else edges[:, 0]
        found += zip(starts.tolist(), edges[:, 1].tolist())
        period *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without those of a run after its first period, joined by single spaces."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep)])


def _searcher(min_words: int, min_periods: int):
    def search_together(bodies: list[bytes], hashed: list[np.ndarray]) -> Iterator[tuple[list[Run], bytes]]:
        ends = np.cumsum([len(h) for h in hashed])
        suspects: dict[int, list[tuple[int, int]]] = {}
        for start, end in _suspects(hashed, min_words, min_periods):
            at = int(np.searchsorted(ends, start, side="right"))
            before = int(ends[at]) - len(hashed[at])
            suspects.setdefault(at, []).append((start - before, end - before))
        for i, body in enumerate(bodies):
            words, runs = body.split(), set()
            for start, end in suspects.get(i, []):
                runs |= find_runs(words, start, end, min_words, min_periods)
            ordered = sorted(runs, key=lambda run: (run[0], run[2]))
            yield ordered, _collapsed(words, ordered) if runs else b" ".join(words)

    def search_batch(texts: pa.Array) -> Iterator[tuple[list[Run], bytes]]:
        bodies: list[bytes] = []
        hashed: list[np.ndarray] = []
        waiting = 0
        for text in texts:
            body = text.as_py() or b""
            words = body.split()
            bodies.append(body)
            hashed.append(np.fromiter(map(hash, words), np.int64, len(words)))
            waiting += len(words)
            if waiting >= _BATCH_WORDS:
                yield from search_together(bodies, hashed)
                bodies, hashed, waiting = [], [], 0
        if bodies:
            yield from search_together(bodies, hashed)

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,text:string>")
    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for found, text in search_batch(texts):
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            collapsed.append(text)
        kind = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))
        joined = pa.array(collapsed, pa.binary()).cast(pa.string(), safe=False)
        return pa.StructArray.from_arrays([pa.array(runs, kind), joined], ["runs", "text"])

    return search


def with_repeats(
    docs: DataFrame, *, text: str = "text", min_words: int = 6, min_periods: int = 4, output: str = "repeats"
) -> DataFrame:
    """Add the struct ``output``: the ``runs`` of the text, and the ``text`` without their repetitions.

    A run is a longest stretch of words in which words ``period`` apart are
    equal, for no smaller period, with at least ``min_words`` words and
    ``min_periods`` (two or more) periods.  Words are what white space parts,
    numbered from 0; runs come in order of ``start``, then ``period``, and may
    overlap.  The shortened text keeps the first period of each run, unless
    another run repeats it, and joins its words by single spaces.  Null, empty
    and blank texts have no runs and an empty shortened text.
    """
    return docs.withColumn(output, _searcher(min_words, min_periods)(utf8(text)))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, of several the first and then that with the smallest period; else null."""
    rank = F.transform(runs, lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run")))
    return F.array_max(rank)["run"]


def repeat_summary(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, the strongest one, and digests of all runs and of the shortened text."""
    found = with_repeats(docs.select("doc_id", "text"), output="repeats")
    found = found.select("doc_id", "repeats", strongest_run(F.col("repeats.runs")).alias("run"))
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    return found.select(
        "doc_id",
        F.size("repeats.runs").cast("long").alias("n_runs"),
        *(F.col(f"run.{c}").alias(c) for c in ("start", "length", "period")),
        F.floor(1000 * F.col("run.length") / F.col("run.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("repeats.runs", line), ""), 256).alias("runs_sha256"),
        F.sha2(F.col("repeats.text"), 256).alias("collapsed_sha256"),
    )
