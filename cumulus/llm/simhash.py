"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

Two fingerprints that differ in at most ``max_distance`` bits differ in at most
half as many in one of their 32-bit halves. The anchors are a covering code for
a half: 31 bits of a perfect Hamming code and one free bit, so that every half
lies within one bit of an anchor, its home. A fingerprint goes to every anchor
within that covering radius plus the threshold of a half. So the home of either
one of a close pair holds both, and comparing per anchor finds every link.

Links become groups by repeatedly pointing each document at the smallest
neighbour, with the links spread over the cluster at all times.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.joins import kept, small_side

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Home fingerprints of one anchor that a single task compares; more are split over tasks.
ANCHOR_HOMES = 20_000
_CODE_BITS = 31
_SUMMED = 65_536


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is in over half of their hashes.

    A-Z count as lower case, words are parted by ASCII white space. A text of
    fewer words than a shingle is one shingle; one without words has 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _SUMMED):
        part = hashes[at:at + _SUMMED].view(np.uint8)
        bits += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (64 bits as a signed long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "text_hash", "fingerprint"])

    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                          F.col(text).alias("text"))
    return columns.mapInArrow(compute, "doc_id bigint, text_hash bigint, fingerprint bigint")


def _syndrome(half: Column) -> Column:
    """Which bit of the code part, counted from 1, parts a half from its home; 0 for none."""
    checks = [sum(1 << i for i in range(_CODE_BITS) if (i + 1) >> k & 1) for k in range(5)]
    parities = [F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(m))).bitwiseAND(F.lit(1)), k) for k, m in enumerate(checks)]
    return sum(parities[1:], parities[0])


def anchor_offsets(radius: int) -> list[list[int]]:
    """By syndrome, the bits to flip for every anchor within ``radius`` of a half, its home first."""
    found: list[list[int]] = [[] for _ in range(_CODE_BITS + 1)]
    for weight in range(radius + 1):
        for flipped in combinations(range(_CODE_BITS + 1), weight):
            syndrome = 0
            for bit in flipped:
                syndrome ^= bit + 1 if bit < _CODE_BITS else 0
            found[syndrome].append(sum(1 << b for b in flipped))
    return [sorted(f, key=lambda m: (m >> _CODE_BITS, m.bit_count(), m)) for f in found]


def _around_anchors(points: DataFrame, max_distance: int) -> DataFrame:
    """A row for each fingerprint and anchor in reach: ``anchor``, ``fingerprint``, ``home``."""
    masks = (", ".join(f"{m}L" for m in found) for found in anchor_offsets(1 + max_distance // 2))
    offsets = F.expr(f"array({', '.join(f'array({m})' for m in masks)})")
    sides = []
    for side in (0, 1):
        half = F.shiftrightunsigned("fingerprint", 32 * side).bitwiseAND(F.lit(0xFFFFFFFF))
        reach = points.select("fingerprint", half.alias("half"),
                              F.posexplode(F.get(offsets, _syndrome(half))).alias("nth", "flip"))
        sides.append(reach.select(
            F.col("half").bitwiseXOR(F.col("flip")).bitwiseOR(F.lit(side << 32)).alias("anchor"),
            "fingerprint", (F.col("nth") == 0).alias("home")))
    return sides[0].unionAll(sides[1])


def _split_large(near: DataFrame, homes: int) -> DataFrame:
    """Adds ``part``: an anchor with many homes is compared in parts, each against all fingerprints around it."""
    large = near.where("home").groupBy("anchor").count().where(F.col("count") > homes).collect()
    if not large:
        return near.withColumn("part", F.lit(0))
    parts = near.sparkSession.createDataFrame(
        [(r.anchor, -(-r["count"] // homes)) for r in large], "anchor bigint, parts int")
    spread = near.join(parts, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    return spread.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "anchor", "fingerprint", (F.col("home") & (F.col("part") == own)).alias("home"), "part")


def _link_group(points: np.ndarray, homes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join everything within ``max_distance`` bits of a home: each member to its group's first."""
    group = np.arange(len(points))
    step = max(1, 4_000_000 // len(points))
    for at in range(0, len(homes), step):
        close = np.bitwise_count(points[None, :] ^ homes[at:at + step, None]) <= max_distance
        for row in close[close.sum(axis=1) > 1]:
            joined = np.unique(group[row])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    linked = np.flatnonzero(group != np.arange(len(points)))
    return points[linked], points[group[linked]]


def links(points: DataFrame, max_distance: int = MAX_DISTANCE, anchor_homes: int = ANCHOR_HOMES) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that join all those within ``max_distance`` bits.

    Not every close pair is listed: per anchor, each member is linked to one of
    its group, so the number of links grows with the fingerprints and not with
    the pairs, while everything reachable stays reachable.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = [batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                   batch.column(2).to_numpy().view(np.uint64), batch.column(3).to_numpy(zero_copy_only=False)]
            now = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            if not len(now[0]):
                continue
            starts = np.flatnonzero(np.r_[True, (now[0][1:] != now[0][:-1]) | (now[1][1:] != now[1][:-1])])
            yield from _compared(now, starts, max_distance)
            rest = [x[starts[-1]:] for x in now]
        if rest is not None:
            yield from _compared(rest, np.array([0, len(rest[0])]), max_distance)

    near = _split_large(_around_anchors(points, max_distance), anchor_homes)
    grouped = near.select("anchor", "part", "fingerprint", "home").repartition("anchor", "part") \
        .sortWithinPartitions("anchor", "part")
    return grouped.mapInArrow(compare, "a bigint, b bigint").distinct()


def _compared(rows: list[np.ndarray], starts: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    """The links of all complete groups: those that begin at ``starts``, but for the last."""
    homes = np.add.reduceat(rows[3][:starts[-1]].astype(np.int64), starts[:-1]) if len(starts) > 1 else np.zeros(0)
    found = []
    for k in np.flatnonzero((homes > 0) & (np.diff(starts) > 1)).tolist():
        points = rows[2][starts[k]:starts[k + 1]]
        found.append(_link_group(points, points[rows[3][starts[k]:starts[k + 1]]], max_distance))
    if found:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], names=["a", "b"])


def components(pairs: DataFrame) -> DataFrame:
    """Each linked ``node`` with the smallest node reachable from it, ``root``, unless that is itself.

    ``pairs`` holds links (``a``, ``b``) in any order and number. Every round
    first points a node's larger neighbours, then its smaller ones, at its
    smallest; it ends when each points at one node, which points nowhere.
    """
    edges = kept(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = kept(smaller.unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        named = edges.select("a").unionAll(edges.select("b").distinct())
        if named.groupBy("a").count().where("count > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _rooted(points: DataFrame, max_distance: int) -> DataFrame:
    """``points`` with ``root``, which is the same for all fingerprints that links join."""
    roots = components(links(points.select("fingerprint"), max_distance))
    return points.join(roots, points.fingerprint == roots.node, "left") \
        .withColumn("root", F.coalesce("root", "fingerprint")).drop("node")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links, the
    document's own included. Null, empty and blank texts have fingerprint 0 and
    are linked like any other. A row without id takes part, but names no group:
    a group of such rows alone has a null ``component_id``. Equal fingerprints
    are compared once, so copies cost nothing beyond their own rows. Other
    columns are ignored, and no rows give no rows.
    """
    prints = kept(fingerprints(docs, doc_id, text, shingle_words).drop("text_hash"))
    rooted = _rooted(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), max_distance)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each near-duplicate group is kept.

    That one has the group's smallest ``doc_id``; a row without id stays only if
    its whole group has none. Groups are told apart by their texts, so documents
    that share an id by mistake but not a text don't displace each other. Of
    rows that repeat both, one stays.
    """
    prints = kept(fingerprints(docs, doc_id, text, shingle_words)
                  .groupBy("doc_id", "text_hash", "fingerprint").agg(F.count("*").alias("copies")))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "copies")
    rooted = _rooted(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), max_distance)
    first = small_side(rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.*"))

    def rows(chosen: DataFrame) -> DataFrame:
        same = docs[doc_id].cast("long").eqNullSafe(chosen["doc_id"]) & (F.xxhash64(docs[text]) == chosen["text_hash"])
        return docs.join(chosen, same, "left_semi")

    return rows(first.where("copies = 1")).unionAll(rows(first.where("copies > 1")).dropDuplicates([doc_id, text]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
