"""Toxicity scores learnt by weak supervision.

Many simple voters look at a text: insults from a short list, word stems that
labelled toxic texts hold far more often than others, and patterns such as
masked swearing or shouting. None of them is trusted. A generative label model
takes the true label of each text as hidden and estimates by expectation
maximisation how often each voter, and the human mark itself, speaks up on toxic
and on other texts. Voters that speak up together, given the label, share their
weight. The posterior labels then train a linear classifier on the shares of
words behind the votes, and only this classifier scores the corpus.

The model is fitted on a bounded sample of labelled texts, in which near copies
count once. Every text is then scored in full, in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cumulus.operators.joins import kept

#: Labelled rows that the model may be fitted on, and word stems that may vote.
MAX_LABELLED, MAX_STEMS = 40_000, 300
TOXIC_SCORE = 0.7
#: Common insults: English, German, French, Spanish.
INSULTS = """
    idiot moron stupid loser scum trash pathetic disgusting worthless clown dumb imbecile
    dumm blöd trottel abschaum versager widerlich vollidiot dummkopf
    imbécile crétin débile abruti minable ordure connard
    idiota imbécil estúpido tonto inútil basura asqueroso patético
""".split()
#: Patterns that can accompany abuse; each counts per word of the text.
PATTERNS = {
    "masked word": re.compile(r"\b[^\W\d_]+[*@#$]{2,}[^\W\d_]*"),
    "shouted word": re.compile(r"\b[A-ZÄÖÜÉÈÑ]{4,}\b"),
    "many marks": re.compile(r"[!?]{2,}"),
}
#: The voter that counts every word with an insult's or a telling stem.
ANY_STEM = "any stem"
_WORD = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = range(3, 11)
#: A stem needs this many labelled toxic texts, and this log-likelihood ratio against chance.
_MIN_TEXTS, _MIN_EVIDENCE = 5, 25.0
#: Texts with fewer words are scored as if they had so many, so that one word isn't a large share.
_FEWEST_WORDS = 100
_CUTS = (0.0, 0.25, 0.5, 1.0, 1.5, 2.0)


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)")))


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    label: str = "toxic", max_rows: int = MAX_LABELLED) -> DataFrame:
    """``text``, ``words`` (distinct) and ``toxic`` of at most ``max_rows`` labelled texts, near copies once.

    Texts whose four words of smallest hash are the same count as near copies.
    """
    some = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()) \
        .select(F.col(doc_id).alias("id"), (F.col(label) == 1).alias("toxic")) \
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = texts.join(F.broadcast(some), "id").select("text", "toxic", _distinct_words(F.col("text")).alias("words"))
    sketch = F.slice(F.array_sort(F.transform("words", lambda w: F.xxhash64(w))), 1, 4)
    return found.withColumn("sketch", sketch).dropDuplicates(["toxic", "sketch"]).drop("sketch")


def telling_stems(sample: DataFrame, max_stems: int = MAX_STEMS) -> list[str]:
    """Beginnings of words, or whole words (ending in ``$``), that toxic texts hold more often than chance explains."""
    by_word = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("c"))
    stems = F.array(F.concat("word", F.lit("$")), *(F.when(F.length("word") >= k, F.substring("word", 1, k))
                                                    for k in _STEM_LENGTHS))
    by_stem = by_word.select(F.explode(stems).alias("stem"), "t", "c").where(F.col("stem").isNotNull()) \
        .groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    total = by_word.agg(F.sum("t").alias("all_t"), F.sum("c").alias("all_c"))
    both, share = F.col("t") + F.col("c"), F.col("all_t") / (F.col("all_t") + F.col("all_c"))
    part = lambda seen, expected: F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)
    evidence = 2 * (part(F.col("t"), both * share) + part(F.col("c"), both * (1 - share)))
    best = by_stem.where(F.col("t") >= _MIN_TEXTS).crossJoin(F.broadcast(total)) \
        .where(F.col("t") > both * share).withColumn("evidence", evidence).where(F.col("evidence") > _MIN_EVIDENCE) \
        .orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").limit(20 * max_stems).select("stem").collect()
    chosen: list[str] = []
    for stem in (r.stem for r in best):
        bare = stem.rstrip("$")
        if len(chosen) < max_stems and not any(bare.startswith(c.rstrip("$")) or c.startswith(bare) for c in chosen):
            chosen.append(stem)
    return chosen


class Voters:
    """Finds what each voter sees in a text: its words per hundred words of the text."""

    def __init__(self, stems: list[str]):
        listed = [*(f"{w}$" for w in INSULTS), *(s for s in stems if s.rstrip("$") not in INSULTS)]
        self.stems = {name: k for k, name in enumerate(listed)}
        self.names = [*listed, ANY_STEM, *PATTERNS]
        self.heads = {s.rstrip("$")[:_STEM_LENGTHS[0]] for s in self.stems}
        self.known: dict[str, tuple[int, ...]] = {}

    def _voters_of(self, word: str) -> tuple[int, ...]:
        if word not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            parts = [f"{word}$", *(word[:k] for k in _STEM_LENGTHS if k <= len(word))]
            self.known[word] = tuple(self.stems[p] for p in parts if p in self.stems)
        return self.known[word]

    def shares(self, text: str) -> dict[int, float]:
        """By voter number, the share in per cent; voters that see nothing are left out."""
        words, heads, head = _WORD.findall(text.lower()), self.heads, _STEM_LENGTHS[0]
        telling = [v for w in words if w[:head] in heads and (v := self._voters_of(w))]
        seen = Counter(chain.from_iterable(telling))
        if telling:
            seen[len(self.stems)] = len(telling)
        for k, pattern in enumerate(PATTERNS.values(), len(self.stems) + 1):
            if n := len(pattern.findall(text)):
                seen[k] = n
        return {k: 100 * n / max(len(words), _FEWEST_WORDS) for k, n in seen.items()}


class LabelModel(NamedTuple):
    """What the hidden labels of the sample are, and how each voter behaves given the label."""

    posterior: np.ndarray
    on_toxic: np.ndarray
    on_other: np.ndarray
    weight: np.ndarray


def fit_label_model(votes: np.ndarray, marks: np.ndarray, rounds: int = 25) -> LabelModel:
    """Estimates hidden labels from ``votes`` (texts by voters, 0 or 1) and human ``marks`` by expectation maximisation.

    ``on_toxic`` and ``on_other`` are how often a voter speaks up on each kind of
    text. Voters correlated beyond the label share their weight.
    """
    votes = np.hstack([votes, marks[:, None]]).astype(np.float32)
    p = np.where(marks > 0, 0.95, 0.05).astype(np.float32)
    base = votes.mean(axis=0)
    for _ in range(rounds):
        toxic, other = p.sum(), (1 - p).sum()
        a = np.clip((votes.T @ p + base) / (toxic + 1), 1e-5, 1 - 1e-5)
        b = np.clip((votes.T @ (1 - p) + base) / (other + 1), 1e-5, 1 - 1e-5)
        rest = votes - (p[:, None] * a + (1 - p[:, None]) * b)
        together = rest.T @ rest
        spread = np.sqrt(np.maximum(np.diag(together), 1e-6))
        correlation = np.clip(together / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 0)
        weight = 1 / (1 + correlation.sum(axis=1))
        weight[-1] = 1
        silent = np.log((1 - a) / (1 - b))
        odds = np.log((toxic + 1) / (other + 1)) + silent @ weight + votes @ (weight * (np.log(a / b) - silent))
        p = (1 / (1 + np.exp(-np.clip(odds, -30, 30)))).astype(np.float32)
    return LabelModel(p, a[:-1], b[:-1], weight[:-1])


def _votes(shares: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Each voter speaks up above the share that best parts the marked texts from the others."""
    best, votes = np.full(shares.shape[1], -np.inf), np.zeros(shares.shape, dtype=np.uint8)
    for cut in _CUTS:
        above = shares > cut
        toxic, other = above[marks > 0].sum(axis=0) + 0.5, above[marks == 0].sum(axis=0) + 0.5
        gain = (toxic - 0.5) / max(marks.sum(), 1) * np.log(toxic / other * ((marks == 0).sum() + 1) / (marks.sum() + 1))
        better = gain > best
        best[better] = gain[better]
        votes[:, better] = above[:, better]
    return votes


def fit_linear(shares: np.ndarray, target: np.ndarray, ridge: float = 0.01, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, its constant last, by Newton's method with a ridge penalty."""
    x = np.hstack([shares, np.ones((len(shares), 1), dtype=shares.dtype)])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


class Classifier(NamedTuple):
    """A linear classifier on the shares of ``stems`` and the fixed voters, with its constant last."""

    stems: list[str]
    weights: np.ndarray


def train(sample: DataFrame, max_stems: int = MAX_STEMS) -> Classifier:
    """The classifier fitted on a sample from ``labelled_sample``.

    Without any toxic or any other text in it, the listed insults alone decide.
    """
    sample = kept(sample)
    stems = telling_stems(sample, max_stems)
    voters = Voters(stems)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [voters.shares(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(s) for s in seen], pa.list_(pa.int32())),
                 pa.array([list(s.values()) for s in seen], pa.list_(pa.float64())), batch.column(1)],
                names=["voters", "shares", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(look, "voters array<int>, shares array<double>, toxic boolean").toArrow()
    marks = rows.column("toxic").to_numpy().astype(np.float32)
    shares = np.zeros((len(marks), len(voters.names)), dtype=np.float32)
    for i, (at, values) in enumerate(zip(rows.column("voters").to_pylist(), rows.column("shares").to_pylist())):
        shares[i, at] = np.minimum(values, 10)
    if not 0 < marks.sum() < len(marks):
        weights = np.zeros(len(voters.names) + 1)
        weights[:len(INSULTS)], weights[-1] = 4.0, -4.0
        return Classifier(stems, weights)
    labels = fit_label_model(_votes(shares, marks), marks)
    return Classifier(stems, fit_linear(shares, labels.posterior))


def score_texts(docs: DataFrame, classifier: Classifier, text: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic in column ``output``.

    A null text counts as empty, and an empty one gets the score of a text
    without any vote. Repeated rows get equal scores; no rows give none. An
    existing column named ``output`` is replaced.
    """
    columns = [c for c in docs.columns if c != output]
    whole = docs.select(*(F.col(c) for c in columns), F.col(text).alias("__text"))
    schema = StructType([*whole.drop("__text").schema.fields, StructField(output, DoubleType())])
    voters, weights = Voters(classifier.stems), classifier.weights.tolist()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [weights[-1] + sum(weights[k] * min(s, 10) for k, s in voters.shares(t.as_py() or "").items())
                    for t in batch.column(batch.num_columns - 1)]
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds, dtype=np.float64), -700, 700)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=schema.names)

    return whole.mapInArrow(compute, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document, by a classifier that saw none of the held-out labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scored = score_texts(docs, train(labelled_sample(docs, labels)))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
