"""Periodic runs of words: stretches that repeat a passage over and over.

Crawlers and broken exports leave texts that say the same passage many times in
a row. A run is a maximal stretch in which words a fixed distance apart, its
period, are equal. Every run holds a Lyndon root: a stretch as long as the
period that is smaller than all its own endings, either by some order of the
words or by the reverse order. The first phase of Baier's suffix sorting groups
the positions of a text by the longest such stretch starting there, so grouping
under both orders names every possible root. A root becomes a run by extending
it both ways as far as the words one period apart agree.

The grouping works on the parts of a text that can hold a run at all: each
window of a few words inside a run comes twice, so any other window cuts the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: A run has at least this many words and repeats its passage at least this many times.
MIN_WORDS, MIN_REPEATS = 24, 3
RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
_ARROW_RUN = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
_MIX = np.int64(0x9E3779B97F4A7C1)


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word at each position of a sequence of ranks 0, 1, 2 ...

    Positions start out grouped by rank. Groups are taken from the highest to
    the lowest; each position in one is appended to the nearest position on its
    left whose group is still to come, and positions that received equally much
    form a new group right above their old one.
    """
    n, groups = len(ranks), max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    group, size, length = list(ranks), list(map(len, members)), [1] * groups
    lower, upper = list(range(-1, groups - 1)), list(range(1, groups + 1))
    left, taken, out = list(range(-1, n - 1)), bytearray(n), [0] * n
    at = groups - 1
    while at >= 0:
        span = length[at]
        now = [i for i in members[at] if group[i] == at]
        for i in now:
            taken[i] = 1
            out[i] = span
        received: dict[int, int] = {}
        for i in now:
            j = left[i]
            while j >= 0 and taken[j]:
                j = left[j]
            while left[i] != j:
                left[i], i = j, left[i]
            if j >= 0:
                received[j] = received.get(j, 0) + 1
        moved: dict[int, dict[int, list[int]]] = {}
        for j, times in received.items():
            moved.setdefault(group[j], {}).setdefault(times, []).append(j)
        for old, by_times in moved.items():
            for times in sorted(by_times, reverse=True):
                these = by_times[times]
                if len(these) == size[old]:
                    length[old] += times * span
                    continue
                new, above = len(members), upper[old]
                members.append(these)
                size.append(len(these))
                length.append(length[old] + times * span)
                lower.append(old)
                upper.append(above)
                upper[old] = new
                if above < new:
                    lower[above] = new
                size[old] -= len(these)
                for j in these:
                    group[j] = new
        at = lower[at]
    return out


class _Extensions:
    """How far two positions of a sequence agree, forwards and backwards.

    Every window whose length is a power of two gets a number, the same for
    equal windows; an answer takes one comparison for each of these lengths.
    """

    def __init__(self, ids: np.ndarray):
        self.n, self.levels = len(ids), [ids.astype(np.int64)]
        while True:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            if len(last) <= half:
                return
            distinct, numbers = np.unique(last[:-half] * (self.n + 1) + last[half:], return_inverse=True)
            if len(distinct) == len(numbers):
                return
            self.levels.append(numbers)

    def forwards(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from ``i`` on and from ``j`` on, where ``i < j``."""
        found = np.zeros(len(i), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            names, inside = self.levels[k], j + found + (1 << k) <= self.n
            here = np.flatnonzero(inside)
            equal = names[i[here] + found[here]] == names[j[here] + found[here]]
            found[here[equal]] += 1 << k
        return found

    def backwards(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words just before ``i`` and just before ``j``, where ``i < j``."""
        found = np.zeros(len(i), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            names, here = self.levels[k], np.flatnonzero(i - found >= 1 << k)
            back = found[here] + (1 << k)
            equal = names[i[here] - back] == names[j[here] - back]
            found[here[equal]] += 1 << k
        return found


def runs_of(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs of a sequence as rows of start, length and period, in that order."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    ids = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    extend, found = _Extensions(ids), [np.empty((0, 3), dtype=np.int64)]
    for ranks in (ids, ids.max(initial=0) - ids):
        period = np.array(lyndon_lengths(ranks.tolist()), dtype=np.int64)
        i = np.flatnonzero((period * min_repeats <= len(ids)) & (np.arange(len(ids)) + period < len(ids)))
        period = period[i]
        before = extend.backwards(i, i + period)
        length = before + period + extend.forwards(i, i + period)
        long = length >= np.maximum(min_words, min_repeats * period)
        found.append(np.stack([i - before, length, period], axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)


def _repeating_parts(words: list[bytes], min_words: int, min_repeats: int) -> list[tuple[int, int]]:
    """Parts of a text, as first word and end, outside which no run reaches.

    A run has ``min_words`` words and repeats ``min_repeats`` times, so a window
    of the part of ``min_words`` beyond two repeats lies in it twice.
    """
    window = min_words * (min_repeats - 2) // min_repeats
    if len(words) < min_words:
        return []
    if window < 1:
        return [(0, len(words))]
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    windows = hashes[:len(words) - window + 1].copy()
    for k in range(1, window):
        windows *= _MIX
        windows += hashes[k:len(words) - window + 1 + k]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[False], np.isin(windows, twice), [False]])))
    parts = zip(edges[::2].tolist(), (edges[1::2] + window - 1).tolist())
    return [(a, b) for a, b in parts if b - a >= min_words]


def text_runs(words: list[bytes], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs of a whole text, as ``runs_of`` gives them."""
    found = [np.empty((0, 3), dtype=np.int64)]
    for a, b in _repeating_parts(words, min_words, min_repeats):
        found.append(runs_of(words[a:b], min_words, min_repeats) + np.array([a, 0, 0]))
    return np.unique(np.concatenate(found), axis=0)


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that a run repeats after saying its passage once."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def find_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed_text``.

    ``runs`` lists each run's start (a word number from 0), length and period,
    by start, then period. ``collapsed_text`` keeps the first period of each run.
    Words are parted by ASCII white space. A null or empty text has no runs and
    an empty collapsed text; repeated rows get equal results; no rows give none.
    Columns of ``docs`` that are named like these two are replaced.
    """
    made = ["runs", "collapsed_text"]
    kept = [c for c in docs.columns if c not in made]
    whole = docs.select(*(F.col(c) for c in kept), F.col(text).alias("__text"))
    schema = StructType([*whole.drop("__text").schema.fields, StructField("runs", ArrayType(RUN)),
                         StructField("collapsed_text", StringType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, ends, texts = [np.empty((0, 3), dtype=np.int64)], [0], []
            for value in batch.column(batch.num_columns - 1).cast(pa.large_binary()):
                words = (value.as_py() or b"").split()
                found = text_runs(words, min_words, min_repeats)
                runs.append(found[np.lexsort((found[:, 2], found[:, 0]))])
                ends.append(ends[-1] + len(found))
                texts.append(collapsed(words, found))
            columns = [pa.array(c) for c in np.concatenate(runs).T]
            listed = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_ARROW_RUN)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], listed, pa.array(texts, pa.binary()).cast(pa.string())], names=schema.names)

    return whole.mapInArrow(compute, schema)


def document_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run, and digests of its runs and collapsed text.

    The strongest run repeats most often, by exact length over period; of equal
    ones the first counts, then that of the shorter period. Without runs its
    four columns are null.
    """
    stronger = lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    found = find_runs(docs.select("doc_id", "text")).withColumn(
        "best", F.aggregate("runs", F.lit(None).cast(RUN), stronger))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    listed = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
