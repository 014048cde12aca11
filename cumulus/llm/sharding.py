"""A uniform shuffle of all rows into shards whose sizes are exact.

Dealing rows out one by one at random gives shards of uneven size. Here the
number of rows that each task sends to each shard is drawn first, from the
hypergeometric law that a uniform shuffle of the whole table would follow. Each
task then permutes its rows, sends the drawn counts, and every shard permutes
what it got. The rows of the communication matrix are drawn inside the tasks
by halving the list of tasks, so no matrix is built anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SHARDS = 8
#: Rows that one task permutes; a larger shard is a series of such blocks.
BLOCK_ROWS = 200_000
SEED = 20_240_229
#: The library's exact sampler takes populations below this.
_EXACT_BELOW = 1_000_000_000


def _draw(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn without return are among the ``good`` ones."""
    if min(good, bad, n) == 0 or good + bad == n:
        return min(good, n)
    if good + bad < _EXACT_BELOW:
        return int(rng.hypergeometric(good, bad, n))
    first, chances = _chances(good, bad, n)
    reached = np.cumsum(chances)
    return first + int(np.searchsorted(reached, rng.random() * reached[-1], side="right"))


def _chances(good: int, bad: int, n: int) -> tuple[int, np.ndarray]:
    """The hypergeometric law around its mode: a first count, and the chances of it and the next ones over the mode's.

    Each follows from the one before by a ratio of whole numbers. Counts over
    ten standard deviations away are less likely than a double can tell from 0.
    """
    total = good + bad
    spread = (n * (good / total) * (bad / total) * ((total - n) / (total - 1))) ** 0.5
    mode, reach = (n + 1) * (good + 1) // (total + 2), int(10 * spread) + 50
    first, last = max(mode - reach, n - bad, 0), min(mode + reach, good, n)
    k = np.arange(first, last, dtype=np.float64)
    logs = np.concatenate([[0.0], np.cumsum(np.log((good - k) / (k + 1) * (n - k) / (bad - n + k + 1)))])
    return first, np.exp(logs - logs.max())


def _split(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows dealt over blocks with ``room`` for so many each."""
    out, rest = np.zeros_like(room), int(room.sum())
    for i in np.flatnonzero(room).tolist():
        rest -= int(room[i])
        out[i] = _draw(rng, int(room[i]), rest, n)
        n -= int(out[i])
    return out


def matrix_row(task: int, rows: np.ndarray, room: np.ndarray, seed: int = SEED) -> np.ndarray:
    """How many rows ``task`` sends to each block: its row of the communication matrix.

    ``rows`` are the rows of every task, ``room`` the sizes of the blocks; both
    sum to the same. The rows of all tasks sum to ``room`` exactly, as each half
    of the tasks gets a draw that every one of them repeats from the same seed.
    """
    low, high = 0, len(rows)
    while high - low > 1:
        middle = (low + high) // 2
        left = _split(np.random.default_rng([seed, low, high]), room, int(rows[low:middle].sum()))
        room, low, high = (left, low, middle) if task < middle else (room - left, middle, high)
    return room


def shard_sizes(rows: int, shards: int) -> list[int]:
    """Sizes of ``shards`` shards for ``rows`` rows; no two differ by more than one."""
    return [rows // shards + (k < rows % shards) for k in range(shards)]


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = SEED,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in it, gapless from 0.

    Every assignment of rows to slots is equally likely. Shard sizes differ by
    one row at most, whatever the rows hold: nulls and repeated rows count like
    any other, and an empty input gives no rows. Columns of ``df`` named shard
    or slot are replaced. The input is written once to ``spark.checkpoint.dir``,
    so that the counts and the exchange see the same rows in the same tasks.
    """
    names = [c for c in df.columns if c not in ("shard", "slot")]
    own = [f"_c{i}" for i in range(len(names))]
    kept = df.select(*[F.col(f"`{c}`").alias(a) for c, a in zip(names, own)],
                     F.spark_partition_id().alias("_task")).checkpoint()
    counts = {r._task: r.n for r in kept.groupBy("_task").agg(F.count("*").alias("n")).collect()}
    tasks = sorted(counts)
    rows = np.array([counts[t] for t in tasks], dtype=np.int64)
    blocks = []  # shard, first slot, rows
    for shard, size in enumerate(shard_sizes(int(rows.sum()), shards)):
        parts = max(1, -(-size // block_rows))
        first = 0
        for part in shard_sizes(size, parts):
            blocks.append((shard, first, part))
            first += part
    room = np.array([b[2] for b in blocks], dtype=np.int64)
    of = np.array([b[0] for b in blocks]), np.array([b[1] for b in blocks])
    index = {t: i for i, t in enumerate(tasks)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, at = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if places is None:
                task = index[batch.column(batch.num_columns - 1)[0].as_py()]
                rng = np.random.default_rng([seed, 1, task])
                places = rng.permutation(np.repeat(np.arange(len(room)), matrix_row(task, rows, room, seed)))
                order = rng.integers(0, 2**63 - 1, len(places))
            block = places[at:at + batch.num_rows]
            new = [block, of[0][block], of[1][block], order[at:at + batch.num_rows]]
            at += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(x, pa.int64()) for x in new)],
                                             names=[*own, "_block", "_shard", "_first", "_order"])

    schema = StructType([*kept.schema.fields[:-1],
                         *(StructField(c, LongType()) for c in ("_block", "_shard", "_first", "_order"))])
    place = F.row_number().over(Window.partitionBy("_block").orderBy("_order"))
    dealt = kept.mapInArrow(deal, schema)
    return dealt.select(*[F.col(a).alias(c) for a, c in zip(own, names)],
                        F.col("_shard").cast("int").alias("shard"),
                        (F.col("_first") + place - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt uniformly over 8 shards whose row counts differ by one at most."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(docs).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
