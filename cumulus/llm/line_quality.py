"""Document quality from the lines that a host repeats on many of its documents.

Lines are normalised and hashed, and for each host the distinct documents that
hold a line are counted. Lines on too large a share of them are boilerplate and
go; a document that loses most of its words with them is rejected. Everything
runs on Spark's own functions. Texts are compared by hash and exact copies
count as one document, so a page stored a thousand times doesn't turn its own
lines into boilerplate. Nor do near copies: a frequent line must also be
frequent among the texts that frequent lines don't mostly cover. A line found
only on texts made up of such lines is thus taken for copied text and stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.joins import kept, small_side

SPACE, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: A line is boilerplate on more than this share of a host's documents, and at least so many.
MAX_LINE_SHARE, MIN_LINE_DOCS = 0.01, 10
#: Texts with this share of their words in frequent lines don't show that a line is boilerplate.
MAX_COVERED_SHARE = 0.5
#: A document is rejected if its words outside boilerplate lines are below this share.
MIN_LEFT_SHARE = 0.5
MIN_WORDS, MAX_REPEAT_SHARE = 50, 0.5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def normal_line(line: Column) -> Column:
    """A line as compared: lower case, each number a 0, no outer white space."""
    return F.regexp_replace(F.trim(F.lower(line)), "[0-9]+", "0")


def text_measures(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    A null or empty text has 0 of each. For the repeated words, each 3-word
    window becomes one number, its hash above its position; once these are
    sorted, equal windows are neighbours.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    filled = F.filter(_lines(whole), lambda line: line.rlike(WORD))
    out = docs.withColumns({
        "_hashes": F.transform(F.regexp_extract_all(whole, F.lit(f"({WORD})")), lambda w: F.xxhash64(w)),
        "_filled": filled,
        "word_chars": (F.length(whole) - F.regexp_count(whole, F.lit(SPACE))).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)).cast("long"),
    })
    hashes, bits = F.col("_hashes"), F.length(F.bin(F.size("_hashes")))
    window = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.call_function("shiftleft", F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)), bits)
        .bitwiseOR(i.cast("long")))
    out = out.withColumns({
        "n_words": F.size(hashes).cast("long"),
        "n_dup_lines": (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long"),
        "_bits": bits,
        "_windows": F.sort_array(window),
    })
    part = lambda packed: F.call_function("shiftrightunsigned", packed, F.col("_bits"))
    repeated = F.filter("_windows", lambda w, i: (part(w) == part(F.get("_windows", i - 1)))
                        | (part(w) == part(F.get("_windows", i + 1))))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    covered = F.flatten(F.transform(repeated, lambda w: F.array(*(w.bitwiseAND(low) + k for k in range(3)))))
    return out.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")) \
        .drop("_hashes", "_filled", "_bits", "_windows")


def host_lines(docs: DataFrame, host: str, text: str) -> DataFrame:
    """The distinct lines of each distinct text of a host.

    Columns are ``host``, ``text_hash``, ``text_words`` (those of all its
    distinct lines), ``line_hash`` and ``line_words``.
    """
    texts = docs.select(F.col(host).alias("host"), F.xxhash64(text).alias("text_hash"),
                        F.array_distinct(F.transform(_lines(F.col(text)), normal_line)).alias("lines"))
    texts = texts.withColumn("text_words", F.regexp_count(F.array_join("lines", "\n"), F.lit(WORD)))
    exploded = texts.select("host", "text_hash", "text_words", F.explode("lines").alias("line"))
    return exploded.where(F.col("line").rlike(WORD)).select(
        "host", "text_hash", "text_words", F.xxhash64("line").alias("line_hash"),
        F.regexp_count("line", F.lit(WORD)).alias("line_words")).distinct()


def frequent_lines(lines: DataFrame, max_share: float = MAX_LINE_SHARE, min_docs: int = MIN_LINE_DOCS) -> DataFrame:
    """The lines on over ``max_share`` of a host's documents and ``min_docs`` at least.

    Columns are ``host``, ``line_hash`` and ``docs``, the number of the host's documents.
    """
    documents = lines.groupBy("host").agg(F.count_distinct("text_hash").alias("docs"))
    held = lines.groupBy("host", "line_hash").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs)
    return held.join(documents, held.host.eqNullSafe(documents.host)) \
        .where(F.col("n") > max_share * F.col("docs")).select(held.host, "line_hash", "docs")


def boilerplate_lines(hits: DataFrame, max_share: float = MAX_LINE_SHARE, min_docs: int = MIN_LINE_DOCS) -> DataFrame:
    """``host`` and ``line_hash`` of the frequent lines that stay frequent without the texts they mostly cover.

    ``hits`` are the host's lines that are frequent, with ``docs``.
    """
    texts = hits.groupBy("host", "text_hash", "text_words", "docs").agg(
        F.collect_list("line_hash").alias("line_hashes"), F.sum("line_words").alias("covered"))
    others = texts.where(F.col("covered") < MAX_COVERED_SHARE * F.col("text_words"))
    return others.select("host", "docs", F.explode("line_hashes").alias("line_hash")) \
        .groupBy("host", "line_hash", "docs").agg(F.count("*").alias("n")) \
        .where((F.col("n") >= min_docs) & (F.col("n") > max_share * F.col("docs"))).select("host", "line_hash")


def _depletion(docs: DataFrame, host: str, text: str, max_share: float, min_docs: int) -> DataFrame:
    """For texts with boilerplate: ``host``, ``text_hash``, ``gone`` (hashes of those lines) and ``gone_words``."""
    lines = host_lines(docs, host, text)
    frequent = small_side(frequent_lines(lines, max_share, min_docs))
    hits = kept(lines.join(frequent, lines.host.eqNullSafe(frequent.host) & (lines.line_hash == frequent.line_hash))
                .select(lines.host, "text_hash", "text_words", lines.line_hash, "line_words", "docs"))
    found = small_side(boilerplate_lines(hits, max_share, min_docs))
    gone = hits.join(found, hits.host.eqNullSafe(found.host) & (hits.line_hash == found.line_hash), "left_semi")
    return gone.groupBy("host", "text_hash").agg(
        F.collect_set("line_hash").alias("gone"), F.sum("line_words").alias("gone_words"))


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text", max_share: float = MAX_LINE_SHARE,
                    min_docs: int = MIN_LINE_DOCS, min_left: float = MIN_LEFT_SHARE) -> DataFrame:
    """``docs`` with ``clean_text``, the measures of the text as it was, ``base_failed`` and ``kept``.

    ``clean_text`` lacks the host's boilerplate lines. ``base_failed`` marks
    texts under 50 words and those with over half of their words in repeated
    3-word windows; a document is ``kept`` if it passes that and at least
    ``min_left`` of the words of its distinct lines are outside boilerplate.
    A null text stays null, has no words and fails; rows without host form one
    host; repeated rows get equal verdicts; no rows give no rows. Columns of
    ``docs`` that are named like these are replaced.
    """
    made = ["clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    docs = docs.drop(*(c for c in made if c not in (host, text)))
    lost = _depletion(docs, host, text, max_share, min_docs).withColumnsRenamed(
        {"host": "_host", "text_hash": "_text_hash", "gone": "_gone", "gone_words": "_gone_words"})
    lost = small_side(lost)
    joined = docs.join(lost, docs[host].eqNullSafe(lost["_host"]) & (F.xxhash64(docs[text]) == lost["_text_hash"]), "left")
    left = F.filter(_lines(F.col(text)), lambda line: ~F.array_contains("_gone", F.xxhash64(normal_line(line))))
    distinct = F.array_join(F.array_distinct(F.transform(_lines(F.col(text)), normal_line)), "\n")
    judged = text_measures(joined, text).withColumns({
        "clean_text": F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(left, "\n")),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEAT_SHARE * F.col("n_words")),
        "_depleted": F.when(F.col("_gone").isNull(), F.lit(False)).otherwise(
            F.col("_gone_words") > (1 - min_left) * F.regexp_count(distinct, F.lit(WORD))),
    })
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("_depleted")) \
        .drop("_host", "_text_hash", "_gone", "_gone_words", "_depleted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and the verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return judge_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                        "n_repeat_words", "base_failed", "kept")
