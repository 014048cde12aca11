"""Finding and removing benchmark passages in training documents.

Every run of ten words of a benchmark item is a window. The windows form a hash
set that is broadcast, and all runs of ten words of every document are looked
up in it, by their full text, so a hit needs no further check. Everything runs
on Spark's own functions. Long documents are scanned in stretches, which keeps
what a task holds at a time small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.joins import kept, small_side

WINDOW_WORDS = 10
#: Words are runs of letters, digits and all characters beyond ASCII.
NOT_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{NOT_WORD}]+"
#: Words of a document that are scanned at a time.
STRETCH = 2048
#: Bytes of windows that are broadcast; a larger set is joined by a shuffle.
BROADCAST_BYTES = 128 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """The words of a text, A-Z in lower case and other letters as they are."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), f"[{NOT_WORD}]+"), "")


def _window_texts(words: Column, count: Column, length: int, stretch: int | None = None) -> Column:
    """``start`` (from 0) and ``gram`` of the windows of ``length`` words, at most ``stretch`` of them."""
    last = count - length if stretch is None else F.least(count - length, F.lit(stretch - 1))
    starts = F.when(count >= length, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.array_join(F.slice(words, i + 1, F.lit(length)), " ").alias("gram")))


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text",
                      length: int = WINDOW_WORDS) -> DataFrame:
    """``gram``, ``length`` and ``item_ids`` of every distinct window of the items.

    An item of fewer words is one window; one without words has none.
    """
    worded = items.select(F.col(item_id).cast("string").alias("item"), _words(F.col(text)).alias("words")) \
        .withColumn("n", F.size("words")).where("n > 0")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.array_join("words", " ").alias("gram")))
    grams = F.when(F.col("n") < length, whole).otherwise(_window_texts(F.col("words"), F.col("n"), length))
    return worded.select("item", F.least("n", F.lit(length)).alias("length"), F.explode(grams).alias("w")) \
        .groupBy(F.col("w.gram").alias("gram"), "length").agg(F.collect_set("item").alias("item_ids"))


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   length: int = WINDOW_WORDS) -> DataFrame:
    """For each distinct document with benchmark windows, their places and items.

    Returns ``hit_id``, ``hit_text`` (hash of the text), ``spans`` (``start`` and
    ``end`` in words) and ``item_ids``.
    """
    windows = kept(benchmark_windows(items, length=length))
    size = windows.agg(F.sum(F.octet_length("gram") + 64).alias("bytes"), F.collect_set("length").alias("lengths")).first()
    if (size.bytes or 0) <= BROADCAST_BYTES:
        windows = F.broadcast(windows)
    worded = docs.select(F.col(doc_id).alias("hit_id"), F.xxhash64(text).alias("hit_text"),
                         _words(F.col(text)).alias("words"))
    cuts = F.transform(F.sequence(F.lit(0), F.size("words"), F.lit(STRETCH)), lambda at: F.struct(
        at.alias("at"), F.slice("words", at + 1, F.lit(STRETCH + length - 1)).alias("words")))
    stretches = worded.select("hit_id", "hit_text", F.explode(cuts).alias("cut")) \
        .select("hit_id", "hit_text", "cut.at", "cut.words").withColumn("n", F.size("words"))
    found = None
    for n in sorted(size.lengths) or [length]:
        grams = stretches.select("hit_id", "hit_text", "at", F.explode(
            _window_texts(F.col("words"), F.col("n"), n, STRETCH)).alias("w"))
        hits = grams.select("hit_id", "hit_text", (F.col("at") + F.col("w.start")).alias("start"),
                            F.col("w.gram").alias("gram")).join(windows.where(F.col("length") == n), "gram")
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("hit_id", "hit_text").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))


def _hit_words(spans: Column) -> Column:
    """Words inside any of the sorted ``spans``."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a.upto, s.end).alias("upto"),
        (a.n + F.greatest(F.lit(0), s.end - F.greatest(a.upto, s.start))).alias("n")), lambda a: a.n)


def _with_hits(docs: DataFrame, hits: DataFrame, doc_id: str, text: str, how: str) -> DataFrame:
    return docs.join(hits, docs[doc_id].eqNullSafe(hits.hit_id) & (F.xxhash64(docs[text]) == hits.hit_text), how)


def decontaminate(docs: DataFrame, items: DataFrame, remove: str = "documents", doc_id: str = "doc_id",
                  text: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the benchmark passages of ``items``.

    ``remove="documents"`` drops every document that holds a window of an item;
    ``remove="spans"`` keeps it and cuts the words of those windows, each with
    what follows it up to the next word. Other documents, null and empty texts
    included, stay as they are, repeated rows alike. No items remove nothing.
    """
    hits = small_side(benchmark_hits(docs, items, doc_id, text, length))
    if remove == "documents":
        return _with_hits(docs, hits, doc_id, text, "left_anti")
    if remove != "spans":
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    parts = F.regexp_extract_all(F.col(text), F.lit(f"({WORD}[{NOT_WORD}]*)"))
    left = F.filter(parts, lambda _, i: ~F.exists("spans", lambda s: (s.start <= i) & (i < s.end)))
    before = F.regexp_extract(F.col(text), f"^[{NOT_WORD}]*", 0)
    cut = F.when(F.col("spans").isNull(), F.col(text)).otherwise(F.concat(before, F.array_join(left, "")))
    joined = _with_hits(docs, hits, doc_id, text, "left")
    return joined.select(*[cut.alias(c) if c == text else docs[c] for c in docs.columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    hits = small_side(benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))
    words = F.array_remove(F.split("text", f"[{NOT_WORD}]+"), "")
    counted = docs.withColumn("n_words", F.coalesce(F.size(words), F.lit(0)).cast("long"))
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    n_hit = F.coalesce(_hit_words(F.col("spans")), F.lit(0)).cast("long")
    return _with_hits(counted, hits, "doc_id", "text", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
