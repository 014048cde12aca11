"""Collocations: phrases of a few words that occur together more often than their parts suggest.

Only the longest windows are counted: each word of a text leads one window of
four columns, padded where its piece of text ends. A phrase occurs as often as
windows begin with it, so one Spark ROLLUP over the window columns, which sums
ever shorter prefixes, gives the count of every phrase of one to four words.

A window is padded from the first word with which it is too rare to be a phrase,
so that what is shuffled stays small. Pairs and groups of three words that are
frequent enough are marked in bitmaps of fixed size, together with, by chance, a
few others; those change no count that is used.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.operators.joins import kept

LONGEST, MIN_COUNT, COVERED_PERCENT, PHRASES = 4, 30, 80, 2000
NO_LANGUAGE = "und"
#: Groups of words are counted in this many parts of so many counters, which a map has so many bits for.
PARTS, COUNTERS, MAP_BITS = 1 << 10, 1 << 20, 1 << 17
#: Bytes of text that a task takes apart at once.
CHUNK_BYTES = 8 << 20
_END = b"\xff"
_PIECES = bytes(0xFF if i in b".,;:!?\n\x0b\x0c\r" else i for i in range(256))
_WINDOW = [f"w{k}" for k in range(1, LONGEST + 1)]
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Languages with the lower-case words of many of their texts, an end mark after each piece."""
    held: defaultdict[str, list[bytes]] = defaultdict(list)
    size: Counter[str] = Counter()

    def take(language: str) -> tuple[str, list[bytes]]:
        joined = _END.join(held.pop(language)).lower().translate(_PIECES) + _END
        size.pop(language)
        return language, joined.replace(_END, b" " + _END + b" ").split()

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            if text.is_valid:
                held[language].append(text.as_py())
                size[language] += len(held[language][-1])
                if size.total() >= CHUNK_BYTES:
                    yield take(max(size, key=size.get))
    for language in list(held):
        yield take(language)


def _numbered(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The words as numbers, and the word of each number; 0 is the end mark."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[_END]
    return np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)), list(numbers)


def _group_keys(language: str, ids: np.ndarray, names: list[bytes]) -> list[np.ndarray]:
    """For groups of 2 and 3 words, a 64-bit key of the one at each position, the same in all tasks.

    Positions too near the end for a group lie before an end mark and have some key.
    """
    seed = xxhash.xxh32_intdigest(language.encode())
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in names), dtype=np.uint64, count=len(names))[ids]
    keys, out = hashes, []
    for k in range(1, LONGEST - 1):
        keys = (keys ^ (keys >> np.uint64(29))) * _FACTOR + np.roll(hashes, -k)
        out.append(keys)
    return out


def _reach(ids: np.ndarray, keys: list[np.ndarray], maps: list[np.ndarray]) -> np.ndarray:
    """How many words from each position on may belong to one phrase; 0 at an end mark.

    ``maps`` tells the pairs, then the groups of three, that are frequent. A
    longer group may be so only if all groups of those sizes in it are.
    """
    reach = np.minimum(ids, 1)
    for size in range(2, LONGEST + 1):
        after = np.append(reach[1:], 0)
        possible = (reach == size - 1) & (after >= size - 1)
        if size - 2 < len(maps):
            part, bit = _slots(keys[size - 2])
            place = part * MAP_BITS + bit % MAP_BITS
            possible &= (maps[size - 2][place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        reach[possible] = size
    return reach


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part that counts each key, and its counter there."""
    slots = (keys >> np.uint64(34)).astype(np.int64)
    return slots // COUNTERS, slots % COUNTERS


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers byte by byte, first the lowest of each; small ones leave zeros that compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<u4").reshape(-1).astype(np.int64)


def frequent_groups(docs: DataFrame, min_count: int, maps: list) -> np.ndarray:
    """A bitmap that marks every group of words with ``min_count`` occurrences in its language.

    ``docs`` has the columns ``lang`` and ``text``; ``maps`` are the broadcast
    bitmaps of smaller groups, from pairs on. Groups are counted by key over all
    texts, in a fixed number of counters, so the bitmap may mark rarer ones too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [m.value for m in maps]
        for language, words in _words_by_language(batches):
            ids, names = _numbered(words)
            keys = _group_keys(language, ids, names)
            part, counter = _slots(keys[len(known)][_reach(ids, keys, known) >= len(known) + 2])
            places, n = np.unique(part * COUNTERS + counter, return_counts=True)
            cuts = np.searchsorted(places, np.arange(PARTS + 1) * COUNTERS)
            filled = np.flatnonzero(np.diff(cuts))
            gaps = [np.diff(places[a:b], prepend=p * COUNTERS) for p, a, b in zip(filled, cuts[filled], cuts[filled + 1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled), pa.array(map(_planes, gaps), pa.binary()),
                 pa.array((_planes(n[a:b]) for a, b in zip(cuts[filled], cuts[filled + 1])), pa.binary())],
                names=["part", "gaps", "n"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked(part: int) -> pa.RecordBatch:
            bits = np.packbits((counters >= min_count).reshape(-1, MAP_BITS).any(axis=0), bitorder="little")
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([bits.tobytes()])], names=["part", "bits"])

        current, counters = None, np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part, gaps, n in zip(*(c.to_pylist() for c in batch.columns)):
                if part != current:
                    if current is not None:
                        yield marked(current)
                    current = part
                    counters[:] = 0
                counters[np.cumsum(_from_planes(gaps))] += _from_planes(n)
        if current is not None:
            yield marked(current)

    counted = docs.mapInArrow(count, "part bigint, gaps binary, n binary").repartition("part").sortWithinPartitions("part")
    bitmap = np.zeros((PARTS, MAP_BITS // 8), dtype=np.uint8)
    for row in counted.mapInArrow(mark, "part bigint, bits binary").collect():
        bitmap[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return bitmap.reshape(-1)


def lead_windows(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """For each language, its windows ``w1`` to ``w4`` with their number of occurrences ``n``.

    Every word leads one window. An empty string stands for the columns past the
    end of a piece of text, or past the words that a phrase with ``min_count`` occurrences can have there.
    """
    maps: list = []
    for _ in range(2, LONGEST):
        maps.append(docs.sparkSession.sparkContext.broadcast(frequent_groups(docs, min_count, maps)))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [m.value for m in maps]
        for language, words in _words_by_language(batches):
            ids, names = _numbered(words)
            reach = _reach(ids, _group_keys(language, ids, names), known)
            at = np.flatnonzero(reach)
            columns = [np.where(reach[at] > k, ids[np.minimum(at + k, len(ids) - 1)], 0) for k in range(LONGEST)]
            starts, start = np.unique(columns[0] * len(names) + columns[1], return_inverse=True)
            rests, rest = np.unique(columns[2] * len(names) + columns[3], return_inverse=True)
            distinct, n = np.unique(start * len(rests) + rest, return_counts=True)
            start, rest = starts[distinct // max(len(rests), 1)], rests[distinct % max(len(rests), 1)]
            text = pa.array([b"", *names[1:]], pa.binary()).cast(pa.string())
            numbers = (start // len(names), start % len(names), rest // len(names), rest % len(names))
            for a in range(0, len(n), 50_000):
                part = slice(a, a + 50_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(n[part]), pa.string()), *(text.take(pa.array(c[part])) for c in numbers),
                     pa.array(n[part])], names=["lang", *_WINDOW, "n"])

    found = docs.mapInArrow(windows, f"lang string, {', '.join(f'{w} string' for w in _WINDOW)}, n bigint")
    return found.groupBy("lang", *_WINDOW).agg(F.sum("n").alias("n"))


def phrase_counts(windows: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``words`` (an array) and ``f``, their occurrences, of all phrases with at least ``min_count``.

    The phrase of no words stands for the language: its count is that of all words.
    """
    level = F.grouping_id()
    rolled = windows.rollup("lang", *_WINDOW).agg(F.sum("n").alias("f"), level.alias("level"))
    words = F.filter(F.array(*_WINDOW), lambda w: w.isNotNull())
    whole = F.col("level") < (1 << LONGEST + 1) - 1
    return rolled.where(whole & ((F.col("f") >= min_count) | (F.col("level") == (1 << LONGEST) - 1))) \
        .select("lang", words.alias("words"), "f").where(~F.array_contains("words", ""))


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT,
                 covered_percent: int = COVERED_PERCENT, phrases: int = PHRASES) -> DataFrame:
    """Each language's best ``phrases`` phrases of two to four words.

    ``score`` is 2,000,000 times the phrase's count ``a`` over the counts ``l``
    and ``r`` of its two parts, at the cut where that is least. A phrase inside a
    longer one that has ``covered_percent`` of its occurrences is left out.
    Rows without a language form one, ``und``; a null or empty text has no
    words; repeated rows count each time; without rows there are no phrases.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    counts = kept(phrase_counts(lead_windows(docs, min_count), min_count))
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    counted = counts.where(F.size("words") > 0)
    part = counted.select("lang", _text(F.col("words")).alias("part"), F.col("f").alias("part_f"))

    size = F.size("words")
    found = counted.where(size > 1).select("lang", "words", F.col("f").alias("a"))
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": _text(F.slice("words", F.lit(1), F.col("k"))),
                             "rest": _text(F.slice("words", F.col("k") + 1, size - F.col("k")))})
    cuts = cuts.join(part.withColumnsRenamed({"part": "first", "part_f": "l"}), ["lang", "first"]) \
        .join(part.withColumnsRenamed({"part": "rest", "part_f": "r"}), ["lang", "rest"])
    score = F.expr("(CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0))) div (CAST(l AS DECIMAL(19,0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", _text(F.col("words")).alias("phrase"), "a").agg(lowest)

    spans = [(start, length) for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)]
    inner = F.array(*(F.when((size > length) & (size >= start + length - 1), _text(F.slice("words", start, length)))
                      for start, length in spans))
    longer = found.select("lang", F.explode(inner).alias("phrase"), "a").where(F.col("phrase").isNotNull()) \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covers = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * covered_percent
    alone = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covers, F.lit(False)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= phrases)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language over all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text"))
