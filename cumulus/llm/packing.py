"""Packing tokenised documents into training windows of fixed length with next to no padding.

Minimum bin slack: for each window, a subset-sum over the lengths still waiting
finds the set of document remainders that fills it closest to capacity, and only
where none fills it exactly is another one cut. The reachable sums are the bits of one integer, so adding a length is a shift and
an OR, and walking the kept integers backwards tells how many remainders of
each length were used. A task packs the documents of its own partition, so
nothing is shuffled and a repeated task gives the same windows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import tokens

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 2048
#: The token that closes every document.
END_ID = 1
#: Remainders that wait for a fitting window before a task packs them.
WAITING = 4096

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def fill_window(counts: dict[int, int], capacity: int) -> list[int]:
    """The lengths, out of ``counts`` of each, whose sum comes closest to ``capacity`` from below.

    Longer lengths are tried first and as soon as some choice fills the window
    exactly the search ends, so short ones stay for later windows. Equal inputs
    give equal choices. Empty if no length fits.
    """
    full = 1 << capacity
    within = (full << 1) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        if length > capacity:
            continue
        for _ in range(min(counts[length], capacity // length)):
            wider = (reached | reached << length) & within
            if wider == reached:
                break
            steps.append((reached, length))
            reached = wider
            if reached & full:
                break
        if reached & full:
            break
    at, chosen = reached.bit_length() - 1, []
    for before, length in reversed(steps):
        if not before >> at & 1:
            chosen.append(length)
            at -= length
    return chosen


def _powers(length: int) -> list[int]:
    """The powers of two that sum to ``length``, largest first."""
    return [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]


class _Packer:
    """Packs one task's documents; ``rows`` holds finished pieces."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.n_waiting = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n, start = len(ids) // 4, 0
        while n - start >= self.window:
            self._close([(doc_id, start, ids[4 * start:4 * (start + self.window)], n)])
            start += self.window
        if start < n:
            self.waiting.setdefault(n - start, []).append((doc_id, start, ids[4 * start:], n))
            self.n_waiting += 1

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, n in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, ids, n, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def pack(self, keep: int) -> None:
        """Fills windows until at most ``keep`` remainders wait."""
        counts = {length: len(pieces) for length, pieces in self.waiting.items()}
        while self.n_waiting > keep:
            chosen = fill_window(counts, self.window)
            pieces = []
            for length in chosen:
                pieces.append(self.waiting[length].pop())
                counts[length] -= 1
                if not counts[length]:
                    del counts[length], self.waiting[length]
            self.n_waiting -= len(pieces)
            slack = self.window - sum(chosen)
            if slack and counts:
                pieces.append(self._cut(min(counts), slack, counts))
                slack = 0
            if slack:
                self._close_in_powers(pieces, self.window - slack)
            else:
                self._close(pieces)

    def _cut(self, length: int, taken: int, counts: dict[int, int]) -> tuple:
        """The first ``taken`` ids of a waiting remainder; none that waits would fit into so few whole."""
        doc_id, start, ids, n = self.waiting[length].pop()
        counts[length] -= 1
        if not counts[length]:
            del counts[length], self.waiting[length]
        rest = length - taken
        self.waiting.setdefault(rest, []).append((doc_id, start + taken, ids[4 * taken:], n))
        counts[rest] = counts.get(rest, 0) + 1
        return doc_id, start, ids[:4 * taken], n

    def _close_in_powers(self, pieces: list[tuple], total: int) -> None:
        """Spreads a task's last tokens over sequences whose lengths are powers of two: these need no padding."""
        pieces = pieces[::-1]
        for room in _powers(total):
            own = []
            while room:
                doc_id, start, ids, n = pieces.pop()
                own.append((doc_id, start, ids[:4 * room], n))
                taken = len(own[-1][2]) // 4
                if taken < len(ids) // 4:
                    pieces.append((doc_id, start + taken, ids[4 * taken:], n))
                room -= taken
            self._close(own)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents, each with its token ids and its place in a sequence.

    A document is its text's ids and ``end_id``; a null or empty text is that id
    alone. Documents of a window or more fill whole windows first and only their
    remainder is combined with others. ``ids`` holds little-endian 32-bit ids,
    ``start`` counts the document's ids before the piece, ``offset`` those before
    it in its sequence. Sequences hold ``window`` ids at most; a task's last ones
    may be shorter powers of two. Repeated rows are separate documents, a null
    ``doc_id`` stays null, other columns are ignored, and no documents give no rows.
    """
    closing = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.word_ids(tokenizer_path)
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for at in range(0, len(keys), 500):
                for key, ids in zip(keys[at:at + 500], encoder.ids(texts[at:at + 500])):
                    packer.add(key, ids + closing)
                if packer.n_waiting > 2 * WAITING:
                    packer.pack(WAITING)
                yield from _piece_batches(packer)
        packer.pack(0)
        yield from _piece_batches(packer)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, PIECES)


def _piece_batches(packer: _Packer) -> Iterator[pa.RecordBatch]:
    rows, packer.rows = packer.rows, []
    if rows:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
