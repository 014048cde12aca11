"""Scoring documents by an n-gram language model learnt from the corpus.

The model is a trie. Level 1 holds the words, level n the words seen after each
node of level n - 1. A node's key is its parent's number times the vocabulary
plus its word, so the keys of a level rise, and they are stored by Elias and
Fano's scheme: the lower 32 bits of each key as they are, the rest as a bit
vector that points to where each upper part begins. A search for a successor
then stays within one context, and how many children a node has, which sets its
backoff weight, is the distance between two such searches. Probabilities are
rounded to a byte each.

Spark counts the n-grams level by level. One shuffle brings each range of a
level to a task, which sums and encodes it into a file of the shared folder.
Workers map these files into memory: processes of a machine share them, and only
pages in use are loaded.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.joins import kept
from cumulus.session import new_work_dir

ORDER = 3
DISCOUNT = 0.75
#: One part in so many, by the checksum of its id, is held out from training.
FOLDS, HELD_OUT = 7, 2

#: What ends a text; no word is like it, as it holds white space.
END = b"\n"
_LOW = np.uint64(0xFFFFFFFF)
#: N-grams that a task gathers before it counts them.
_CHUNK = 2_000_000
#: Tokens whose n-grams form one range of a level.
RANGE_TOKENS = 2_000_000
_SELECT = np.array([[([k for k in range(8) if b >> k & 1] + [8] * 8)[n] for n in range(8)] for b in range(256)], dtype=np.uint8)


class EliasFano:
    """Rising whole numbers below 2**63, searched in bulk. Built by :meth:`encode` and read from its bytes."""

    @staticmethod
    def encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lower halves, the bit vector of upper parts, and the number of its zeros before each of its words."""
        upper = (keys >> 32) - (keys[0] >> 32)
        ones = upper + np.arange(len(keys))
        bits = np.zeros((int(ones[-1]) // 64 + 2) * 64, dtype=np.uint8)
        bits[ones] = 1
        vector = np.packbits(bits, bitorder="little").view("<u8")
        zeros = np.r_[0, np.cumsum(64 - np.bitwise_count(vector).astype(np.int64))].astype("<i8")
        return (keys.astype(np.uint64) & _LOW).astype("<u4"), vector, zeros

    def __init__(self, first: int, low: np.ndarray, vector: np.ndarray, zeros: np.ndarray):
        self.first, self.low, self.vector, self.zeros = first >> 32, low, vector, zeros

    def _begins(self, upper: np.ndarray) -> np.ndarray:
        """How many keys have a smaller upper part: what precedes the zero that ends the part before."""
        nth = np.clip(upper - 1, 0, int(self.zeros[-1]) - 1)
        word = np.searchsorted(self.zeros, nth, side="right") - 1
        rest, bits = nth - self.zeros[word], ~self.vector[word]
        at = np.zeros(len(nth), dtype=np.int64)
        for byte in range(8):
            ones = np.bitwise_count(bits >> np.uint64(8 * byte) & np.uint64(255)).astype(np.int64)
            skip = (at == 8 * byte) & (rest >= ones)
            rest, at = np.where(skip, rest - ones, rest), np.where(skip, at + 8, at)
        value = (bits >> at.astype(np.uint64) & np.uint64(255)).astype(np.int64)
        place = word * 64 + at + _SELECT[value, np.minimum(rest, 7)]
        return np.where(upper <= 0, 0, np.minimum(place - nth, len(self.low)))

    def rank(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of the rising ``keys``, how many stored ones are smaller, and whether it is stored itself."""
        upper = (keys >> 32) - self.first
        differs = np.diff(upper, prepend=0) != 0  # sorted keys come in runs with one upper part
        differs[:1] = True
        runs, run, starts = upper[differs], np.cumsum(differs) - 1, np.flatnonzero(differs)
        lows, highs, wanted = self._begins(runs), self._begins(runs + 1), (keys & 0xFFFFFFFF).astype(np.uint32)
        low, high, end = lows[run], highs[run], highs[run]
        stops = np.r_[starts[1:], len(keys)]
        for k in np.flatnonzero(stops - starts > 16):
            own = slice(starts[k], stops[k])
            low[own] += np.searchsorted(self.low[lows[k]:highs[k]], wanted[own])
            high[own] = low[own]
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            less = self.low[middle] < wanted[active]
            low[active[less]] = middle[less] + 1
            high[active[~less]] = middle[~less]
            active = active[low[active] < high[active]]
        hit = low < end
        hit[hit] = self.low[low[hit]] == wanted[hit]
        return low, hit


def _to_code(p: np.ndarray) -> np.ndarray:
    """A byte for each probability, in eighths of a power of two, never rounded up."""
    return np.clip(np.ceil(-8 * np.log2(np.maximum(p, 1e-12))), 0, 255).astype(np.uint8)


_FROM_CODE = 2.0 ** (-np.arange(256) / 8)


def _segment(keys: np.ndarray, counts: np.ndarray | None, codes: np.ndarray) -> bytes:
    """A range of a level as its file holds it. Counts take as many bytes as the largest needs."""
    low, vector, zeros = EliasFano.encode(keys)
    counts = np.empty(0, dtype=np.uint8) if counts is None else counts.astype(np.min_scalar_type(int(counts.max())))
    about = np.array([keys[0], keys[-1], len(keys), len(vector), len(counts) and counts.itemsize], dtype="<i8")
    return b"".join(x.tobytes() for x in (about, vector, zeros, low, counts, codes))


class Level:
    """One level of the trie: the mapped files of its ranges with keys, exact counts and coded probabilities."""

    def __init__(self, files: tuple[str, ...]):
        paths = [f if os.path.isabs(f) else SparkFiles.get(f) for f in files]
        maps = [np.asarray(np.memmap(p, dtype=np.uint8, mode="r")) for p in paths if os.path.getsize(p)]
        self.keys, self.counts, self.codes, lasts, starts = [], [], [], [], [0]
        for data in sorted(maps, key=lambda m: int(m[:8].view("<i8")[0])):
            first, last, size, length, width = map(int, data[:40].view("<i8"))
            vector, zeros, low, counts, codes, _ = np.split(
                data[40:], np.cumsum([8 * length, 8 * length + 8, 4 * size, width * size, size]))
            self.keys.append(EliasFano(first, low.view("<u4"), vector.view("<u8"), zeros.view("<i8")))
            self.counts.append(counts.view(f"<u{width or 1}"))
            self.codes.append(codes)
            lasts.append(last)
            starts.append(starts[-1] + size)
        self.lasts, self.starts, self.size = np.array(lasts, dtype=np.int64), np.array(starts), starts[-1]

    def _ranges(self, ends: np.ndarray, asked: np.ndarray, side: str) -> Iterator[tuple[int, slice]]:
        """The ranges that rising numbers fall into, each with its slice of them."""
        cuts = np.searchsorted(asked, ends, side=side)
        for k, (start, stop) in enumerate(zip(np.r_[0, cuts[:-1]], cuts)):
            if start < stop:
                yield k, slice(start, stop)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """For each of the rising ``keys`` its node number, or -1."""
        node = np.full(len(keys), -1)
        for k, own in self._ranges(self.lasts, keys, "right"):
            at, hit = self.keys[k].rank(keys[own])
            node[own] = np.where(hit, at + self.starts[k], -1)
        return node

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """How many of the level's keys are smaller than each of the rising ``keys``."""
        out = np.full(len(keys), self.size)
        for k, own in self._ranges(self.lasts, keys, "right"):
            out[own] = self.keys[k].rank(keys[own])[0] + self.starts[k]
        return out

    def count(self, nodes: np.ndarray) -> np.ndarray:
        """How often each of the rising ``nodes`` was seen."""
        out = np.empty(len(nodes), dtype=np.int64)
        for k, own in self._ranges(self.starts[1:], nodes, "left"):
            out[own] = self.counts[k][nodes[own] - self.starts[k]]
        return out

    def probability(self, nodes: np.ndarray) -> np.ndarray:
        """The discounted probability of each of the rising ``nodes`` after its context."""
        out = np.empty(len(nodes))
        for k, own in self._ranges(self.starts[1:], nodes, "left"):
            out[own] = _FROM_CODE[self.codes[k][nodes[own] - self.starts[k]]]
        return out


def word_keys(text: bytes | None) -> np.ndarray:
    """A 55-bit number for each word of a text, A-Z in lower case, and for its end."""
    words = (text or b"").lower().split()
    words.append(END)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    return (hashes >> np.uint64(9)).astype(np.int64)


class Trie:
    """The levels as far as they are built, as one worker sees them."""

    def __init__(self, levels: tuple[tuple[str, ...], ...]):
        self.levels = [Level(files) for files in levels]
        self.words = self.levels[0].size
        self.end = int(self.levels[0].find(word_keys(b""))[0])

    def contexts(self, nodes: np.ndarray, begins: np.ndarray, depth: int) -> np.ndarray:
        """The node of level ``depth`` before each word, or -1. A text's first word follows another text's end."""
        before = np.r_[-1, nodes[:-1]]
        before[begins] = self.end if depth == 1 else -1
        return before

    def walk(self, keys: np.ndarray, begins: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each level, the node of the n-gram that ends at each of ``keys``, or -1.

        ``begins`` marks the first word of each text. Equal n-grams are searched
        once: after the nodes come each word's place among the distinct n-grams,
        and the nodes of these, which rise but for those not found.
        """
        out, asked = [], keys
        for depth, level in enumerate(self.levels):
            if depth:
                before = self.contexts(out[-1][0], begins, depth)
                asked = np.where((before >= 0) & (out[0][0] >= 0), before * self.words + out[0][0], -1)
            back, unique = pd.factorize(asked, sort=True)
            nodes = level.find(unique)
            out.append((nodes[back], back, nodes))
        return out

    def backoff(self, nodes: np.ndarray, depth: int) -> np.ndarray:
        """What each of the rising ``nodes`` of level ``depth`` leaves to shorter contexts.

        That is what discounting took from its children, or all if it has none.
        """
        bounds = self.levels[depth].rank((nodes[:, None] + np.array([0, 1])).ravel() * self.words)
        children = bounds[1::2] - bounds[::2]
        return np.where(children, DISCOUNT * children / self.levels[depth - 1].count(nodes), 1)


@functools.lru_cache(maxsize=1)
def _trie(levels: tuple[tuple[str, ...], ...]) -> Trie:
    return Trie(levels)


@functools.lru_cache(maxsize=1)
def _cuts(levels: tuple[tuple[str, ...], ...], tokens: int) -> np.ndarray:
    """Keys that cut the next level into ranges whose n-grams cover about ``tokens`` tokens each.

    A node's children cover as many tokens as the node; those of a frequent one are cut by their words.
    """
    trie, before, cuts = _trie(levels), 0, []
    for start, counts in zip(trie.levels[-1].starts, trie.levels[-1].counts):
        ends = before + np.cumsum(counts, dtype=np.int64)
        marks = np.arange(before // tokens + 1, ends[-1] // tokens + 1) * tokens
        at = np.searchsorted(ends, marks)
        share = 1 - (ends[at] - marks) / counts[at]
        cuts.append((start + at) * trie.words + (share * trie.words).astype(np.int64))
        before = int(ends[-1])
    return np.concatenate(cuts)


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch in slices of bounded text, with the keys of their words and where each text begins."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary()).to_pylist()
        first = size = 0
        for at, text in enumerate(texts, 1):
            size += len(text or b"")
            if size > 4_000_000 or at == len(texts):
                words = [word_keys(t) for t in texts[first:at]]
                begins = np.cumsum([0, *map(len, words)])[:-1]
                yield batch.slice(first, at - first), np.concatenate(words), begins
                first, size = at, 0


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones: the upper, mostly zero, compress well."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in rising order with the sums of their counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first)


class NgramModel:
    """The files of a trained trie and the totals of its training data. Every n-gram is kept."""

    def __init__(self, docs: DataFrame, text: str = "text", order: int = ORDER, range_tokens: int = RANGE_TOKENS):
        self.range_tokens = range_tokens
        self.docs = docs.select(F.col(text).alias("text"))
        self.folder = new_work_dir(docs.sparkSession, "ngrams")
        self.levels: tuple[tuple[str, ...], ...] = ()
        words = kept(self._words())
        total = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
        self.tokens, self.words = total.tokens or 0, total.words
        if self.words:
            self._add_level(words.repartitionByRange(self.words // range_tokens + 1, "key"), order)
            while len(self.levels) < order:
                self._add_level(self._longer(), order)

    def _words(self) -> DataFrame:
        """``key`` and ``n`` of every word."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, n in _counted(keys for _, keys, _ in _texts(batches, 0)):
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

        return self.docs.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))

    def _longer(self) -> DataFrame:
        """Keys of the next level's nodes with their counts in blocks, each range of keys in one partition."""
        levels, size = self.levels, self.range_tokens

        def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for _, keys, begins in _texts(batches, 0):
                trie = _trie(levels)
                if trie.levels[-1].size * trie.words >= 2**63:
                    raise OverflowError("the n-grams of this order are too many to number them in 63 bits")
                found = trie.walk(keys, begins)
                before = trie.contexts(found[-1][0], begins, len(levels))
                yield (before * trie.words + found[0][0])[before >= 0]

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, n in _counted(grams(batches)):
                ends = np.r_[np.searchsorted(keys, _cuts(levels, size)), len(keys)]
                blocks = [(k, a, b) for k, (a, b) in enumerate(zip(np.r_[0, ends[:-1]], ends)) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _, _ in blocks], pa.int32()),
                     pa.array([_planes(np.diff(keys[a:b], prepend=0)) for _, a, b in blocks], pa.binary()),
                     pa.array([_planes(n[a:b]) for _, a, b in blocks], pa.binary())], names=["range", "steps", "n"])

        return self.docs.mapInArrow(count, "range int, steps binary, n binary") \
            .repartitionById(self.tokens // size + 1, F.col("range")).select("steps", "n")

    def _add_level(self, grams: DataFrame, order: int) -> None:
        """Sums and encodes each partition of ``grams``, and has the workers map the files."""
        levels, tokens = self.levels, self.tokens

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, counts = [], []
            for batch in batches:
                if levels:
                    keys += [np.cumsum(_numbers(x.as_py())) for x in batch.column(0)]
                    counts += [_numbers(x.as_py()) for x in batch.column(1)]
                elif batch.num_rows:
                    keys.append(batch.column(0).to_numpy())
                    counts.append(batch.column(1).to_numpy())
            if keys:
                keys, n = _summed(keys, counts)
                seen = _trie(levels).levels[-1].count(keys // _trie(levels).words) if levels else tokens
                data = _segment(keys, n if len(levels) + 1 < order else None, _to_code((n - DISCOUNT) / seen))
                yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["data"])

        spark, path = grams.sparkSession, f"{self.folder}/level{len(levels) + 1}"
        # The text format writes bytes as they are, so that a file can be mapped.
        grams.mapInArrow(encode, "data binary").select(F.col("data").cast("string")) \
            .write.option("compression", "none").text(path)
        files = []
        for file in spark.read.text(path).inputFiles():
            if urlparse(file).scheme == "file":  # a mounted folder, which all machines share
                files.append(unquote(urlparse(file).path))
            else:
                spark.sparkContext.addFile(file)
                files.append(os.path.basename(file))
        self.levels += (tuple(files),)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with n_tokens, n_known, base_score and score of each whole text.

        A text's tokens are its words and one end. ``n_known`` counts those seen
        in training, ``base_score`` is their log10 probability by counts plus
        one, ``score`` that by the model. A null text is an empty one; repeated
        rows get equal scores; no rows give no rows. After training on no rows no
        word is known and each score is 0. Columns of ``docs`` with these names
        are replaced.
        """
        new = ["n_tokens", "n_known", "base_score", "score"]
        docs = docs.drop(*new)
        levels, tokens, words, at = self.levels, self.tokens, self.words, docs.columns.index(text)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, keys, begins in _texts(batches, at):
                if levels:
                    counts, p = _probabilities(_trie(levels), keys, begins, tokens)
                else:
                    counts, p = np.zeros(len(keys)), np.ones(len(keys))
                base = np.log10((counts + 1) / (tokens + words + 1))
                sums = [np.diff(np.r_[begins, len(keys)]), np.add.reduceat((counts > 0).astype(np.int64), begins),
                        np.add.reduceat(base, begins), np.add.reduceat(np.log10(p), begins)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, sums)], names=[*rows.schema.names, *new])

        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
        return docs.mapInArrow(score, f"{fields}, n_tokens bigint, n_known bigint, base_score double, score double")


def _counted(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys in rising order and their counts, for about ``_CHUNK`` keys at a time."""
    waiting, size = [], 0
    for keys in parts:
        waiting.append(keys)
        size += len(keys)
        if size > _CHUNK:
            yield np.unique(np.concatenate(waiting), return_counts=True)
            waiting, size = [], 0
    if size:
        yield np.unique(np.concatenate(waiting), return_counts=True)


def _probabilities(trie: Trie, keys: np.ndarray, begins: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's count, and its probability after the words before it, mixed from the longest context down.

    Words not seen in training are one class, with what discounting takes from the others.
    """
    def each(values: Callable[[np.ndarray], np.ndarray], depth: int, missing: float) -> np.ndarray:
        """The values of each word's node, in the type of ``missing``, which stands for those not found."""
        _, back, nodes = found[depth]
        out = np.full(len(nodes), missing)
        out[nodes >= 0] = values(nodes[nodes >= 0])
        return out[back]

    found = trie.walk(keys, begins)
    p = each(trie.levels[0].probability, 0, DISCOUNT * trie.words / tokens)
    for depth in range(1, len(found)):
        left = np.r_[1, each(lambda nodes: trie.backoff(nodes, depth), depth - 1, 1.0)[:-1]]
        left[begins] = trie.backoff(np.array([trie.end]), 1)[0] if depth == 1 else 1
        p = left * p + each(trie.levels[depth].probability, depth, 0.0)
    return each(trie.levels[0].count, 0, 0), p


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; one without id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a trigram model of those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = NgramModel(docs.where(~held_out(F.col("doc_id"))))
    return model.score(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                                    F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
