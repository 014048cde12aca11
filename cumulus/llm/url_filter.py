"""Allow and block lists for URLs, held in a cascade of Bloom filters that is never wrong on the corpus.

A Bloom filter lets some keys through that aren't listed. But the keys that will
ever be asked for are known: they are those of the corpus. So a second filter
holds the keys that the first wrongly let through, a third the listed keys that
the second wrongly holds, and so on until nothing is wrong any more. What is
sent to the executors is a few bits a listed key, and no join is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOST, PATH = r"(?s)^.*?://([^/?#]*)", r"(?s)^.*?://[^/?#]*([^?#]*)"
#: Share of absent keys that the second and later filters let through.
LATER_RATE = 0.5


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains, to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


class Bloom:
    """A Bloom filter over strings; ``salt`` makes the filters of a cascade independent."""

    def __init__(self, keys: Iterable[str], rate: float, salt: int):
        keys = set(keys)
        self.salt = salt
        self.hashes = max(1, round(-math.log2(rate)))
        self.size = max(8, math.ceil(len(keys) * self.hashes / math.log(2)))
        self.bits = bytearray(-(-self.size // 8))
        for key in keys:
            for at in self._places(key):
                self.bits[at >> 3] |= 1 << (at & 7)

    def _places(self, key: str) -> Iterator[int]:
        whole = xxhash.xxh3_128_intdigest(key, self.salt)
        first, step = whole >> 64, whole & 0xFFFFFFFFFFFFFFFF | 1
        return ((first + k * step) % self.size for k in range(self.hashes))

    def __contains__(self, key: str) -> bool:
        return all(self.bits[at >> 3] >> (at & 7) & 1 for at in self._places(key))


class Cascade:
    """Filters that by turns hold listed keys and keys wrongly let through.

    Exact for the listed keys and for all others of which ``first`` let through
    only ``passed``.
    """

    def __init__(self, first: Bloom, listed: set[str], passed: set[str]):
        self.levels = [first]
        inside, outside = passed - listed, listed
        while inside:
            level = Bloom(inside, LATER_RATE, len(self.levels))
            self.levels.append(level)
            inside, outside = {k for k in outside if k in level}, inside

    def __contains__(self, key: str) -> bool:
        for depth, level in enumerate(self.levels):
            if key not in level:
                return depth % 2 == 1
        return len(self.levels) % 2 == 1


def url_keys(host: str, path: str, path_lengths: Iterable[int]) -> Iterator[str]:
    """Every key by which a rule could fit a URL: the host and its parent domains, with beginnings of the path.

    The longest come first; among keys of one length, that with the longer host.
    """
    labels = host.split(".")
    domains = [".".join(labels[k:]) for k in range(len(labels))]
    starts = [path[:n] for n in path_lengths if n <= len(path)]
    return iter(sorted((d + s for d in domains for s in starts), key=len, reverse=True))


def build_cascade(urls: DataFrame, rules: Iterable[Rule]) -> Cascade:
    """The cascade for the keys of ``rules`` that is exact on all keys of ``urls`` (``host`` and ``path``).

    One pass estimates how many keys there are, which sets the first filter's
    rate so that it wrongly lets through about as many as are listed; another
    finds these. So what reaches the driver grows with the list, not the corpus.
    """
    rules = list(rules)
    listed = {r.key for r in rules}
    lengths = sorted({len(r.path) for r in rules})
    hosts = urls.agg(F.approx_count_distinct(F.struct("host", "path")).alias("n"),
                     F.max(F.size(F.split("host", "[.]"))).alias("labels")).first()
    universe = max(1, hosts.n * (hosts.labels or 1) * len(lengths))
    first = Bloom(listed, min(0.5, max(len(listed), 1) / universe), 0)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {k for host, path in zip(*(c.to_pylist() for c in batch.columns))
                     for k in url_keys(host, path, lengths) if k not in listed and k in first}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], names=["key"])

    wrong = urls.select("host", "path").mapInArrow(passed, "key string").distinct().collect()
    return Cascade(first, listed, {r.key for r in wrong})


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = RULES, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides. A URL that none fits isn't listed: it has
    a null ``rule`` and the verdict ``default``. So has a null or malformed URL,
    whose host and path are empty. Columns of ``pages`` that are named like the
    new ones are replaced; no rows give no rows, no rules list nothing.
    """
    rules = list(rules)
    address = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(address, HOST, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*[F.col(f"`{c}`") for c in names], host.alias("host"), F.regexp_extract(address, PATH, 1).alias("path"))
    cascade = build_cascade(parts, rules)
    lengths = sorted({len(r.path) for r in rules})
    verdicts = {r.key: r.verdict for r in rules}

    @F.pandas_udf("string")
    def listed_key(hosts, paths):
        return hosts.combine(paths, lambda h, p: next((k for k in url_keys(h, p, lengths) if k in cascade), None))

    judged = parts.withColumn("rule", listed_key("host", "path"))
    verdict = F.lit(default)
    for value in sorted(set(verdicts.values())):
        keys = [k for k, v in verdicts.items() if v == value]
        verdict = F.when(F.col("rule").isin(keys), F.lit(value)).otherwise(verdict)
    return judged.withColumn("verdict", verdict)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")) \
        .select("page_id", "host", "path", "rule", "verdict")
