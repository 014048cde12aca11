"""Exact token counts of whole texts, without moving a word between machines.

Two tiers answer for each word. The first is a table of the corpus's most
frequent words and their token counts, broadcast to every worker; it has a
fixed number of entries. The second is the worker's own cache, which asks the
tokenizer once for each other word it meets. The table only saves work: every
text is counted in full whether its words are in it or not.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cumulus.llm import tokens

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words that each task puts forward, and words that the shared table holds.
TASK_WORDS, TABLE_WORDS = 8192, 65_536
TOKEN_LIMIT = 512
#: Bytes of text whose words a worker holds at once.
SLICE_BYTES = 2_000_000


def slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds some ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for first, end in zip(cuts, cuts[1:]):
            yield batch.slice(first, end - first)


def frequent_words(docs: DataFrame, text: str = "text", task_words: int = TASK_WORDS,
                   table_words: int = TABLE_WORDS) -> list[bytes]:
    """The most frequent words of all texts, by the counts that tasks put forward.

    Every task counts all its words and passes on its ``task_words`` largest
    counts, so what is shuffled doesn't grow with the number of words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in slices(batches, 0):
            for value in batch.column(0).cast(pa.binary()).to_pylist():
                if value:
                    seen.update(tokens.spaced_words(value))
            if len(seen) > 40 * task_words:
                seen = Counter(dict(seen.most_common(10 * task_words)))
        top = seen.most_common(task_words)
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())],
            names=["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n bigint")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(table_words)
    return [bytes(r.word) for r in top.select("word").collect()]


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in column ``output``.

    No begin, end or padding tokens are counted; special strings inside a text
    count as the tokenizer treats them by default. A null or empty text has 0
    tokens. Repeated rows get equal counts and no rows give none. An existing
    column named ``output`` is replaced.
    """
    spark = docs.sparkSession
    words = frequent_words(docs, text)
    lengths = tokens.WordLengths(tokenizer_path).count(words) if words else []
    table = spark.sparkContext.broadcast(dict(zip(words, lengths)))
    docs = docs.drop(output)
    schema = StructType([*docs.schema.fields, StructField(output, LongType())])
    at = docs.columns.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_lengths(tokenizer_path, table)
        for batch in slices(batches, at):
            n = counter.count(batch.column(at).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(n, pa.int64())], names=[*batch.schema.names, output])

    return docs.mapInArrow(count, schema)


_LENGTHS: dict[tuple[str, int], tokens.WordLengths] = {}


def _worker_lengths(path: str, table) -> tokens.WordLengths:
    """This worker's cache for a tokenizer file and a broadcast table; only the newest is kept."""
    key = (path, id(table.value))
    if key not in _LENGTHS:
        _LENGTHS.clear()
        _LENGTHS[key] = tokens.WordLengths(path, table.value)
    return _LENGTHS[key]


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a 512-token window."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, path)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
