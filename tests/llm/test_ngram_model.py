import math
import random
from collections import Counter

import numpy as np
import pytest

from cumulus.llm import ngram_model


def test_search_equals_a_sorted_list():
    rng = np.random.default_rng(1)
    for high in (40, 2**20, 2**36, 2**45, 2**62):
        keys = np.unique(rng.integers(0, high, 5000))
        coded = ngram_model.EliasFano(int(keys[0]), *ngram_model.EliasFano.encode(keys))
        asked = np.concatenate([keys, rng.integers(0, high, 5000), keys + 1, [0, 2**62]])
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        order = np.argsort(asked)
        rank, hit = coded.rank(asked[order])
        assert (rank == np.searchsorted(keys, asked[order])).all()
        assert (hit == (keys[at] == asked)[order]).all()


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    follows = {f"w{i}": [f"W{rng.randrange(60)}" for _ in range(3)] for i in range(60)}
    texts = []
    for _ in range(400):
        words = ["w1"]
        for _ in range(rng.randrange(60)):
            words.append(rng.choice(follows[words[-1].lower()]))
        texts.append(" ".join(words))
    texts += [None, "", "\n ", "never seen", "w1 " * 3000]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, score string").repartition(4)


def test_scores_follow_counts_and_predict_held_out_text(corpus):
    train = corpus.where("doc_id % 5 > 0 and doc_id < 400")
    model = ngram_model.NgramModel(train)
    tokens = lambda text: (text or "").lower().split() + ["\n"]
    seen = Counter(t for r in train.collect() for t in tokens(r.text))
    total = sum(seen.values())
    assert (model.tokens, model.words) == (total, len(seen))
    rows = model.score(corpus).collect()
    for r in rows:
        own = tokens(r.text)
        assert r.n_tokens == len(own) and r.n_known == sum(t in seen for t in own)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own))
    held = [r for r in rows if r.doc_id % 5 == 0 and r.doc_id < 400]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


def test_next_word_probabilities_sum_to_one_at_most(corpus, spark):
    model = ngram_model.NgramModel(corpus)
    words = sorted({t for r in corpus.collect() for t in (r.text or "").lower().split()})
    for context in ("w1", "w7 w3", "unheard"):
        texts = [context, *(f"{context} {w}" for w in words), f"{context} qqq"]
        scores = {r.text: r.score for r in model.score(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
        ends = {t: 10 ** (model_end(model, spark, t)) for t in texts}
        start = 10 ** scores[context] / ends[context]
        p = sum(10 ** scores[t] / ends[t] for t in texts[1:]) / start + ends[context]
        assert 0.85 < p <= 1.0001


def test_ngrams_seen_once_count(spark):
    model = ngram_model.NgramModel(spark.createDataFrame([("a b c",), ("d e f",), ("g b f",)], "text string"))
    asked = spark.createDataFrame([(t,) for t in ("a b c", "a b f", "d e f", "d b f")], "text string")
    score = {r.text: r.score for r in model.score(asked).collect()}
    assert len(model.levels) == ngram_model.ORDER
    assert score["a b c"] > score["a b f"] and score["d e f"] > score["d b f"]


def model_end(model, spark, text):
    """log10 of the probability that ``text`` ends after its last word, from the same model."""
    keys = ngram_model.word_keys(text.encode())
    return float(np.log10(ngram_model._probabilities(ngram_model._trie(model.levels), keys, np.array([0]), model.tokens)[1][-1]))


def test_counts_beyond_32_bits_are_kept(tmp_path):
    keys, counts = np.array([3, 2**40, 2**54]), np.array([5, 2**35 + 1, 2**32])
    (tmp_path / "part").write_bytes(ngram_model._segment(keys, counts, np.zeros(3, dtype=np.uint8)) + b"\n")
    level = ngram_model.Level((str(tmp_path / "part"),))
    assert level.count(np.arange(3)).tolist() == counts.tolist()


def _plain_score(texts, asked):
    """log10 probability of ``asked`` by absolute discounting on the n-grams of ``texts``, without rounding."""
    tokens = lambda text: [w.lower() for w in (text or "").split()] + ["\n"]
    grams = [Counter() for _ in range(3)]
    for text in texts:
        for n in range(3):
            padded = (["\n"] if n else []) + tokens(text)
            grams[n].update(tuple(padded[i:i + n + 1]) for i in range(len(padded) - n))
    total, out = sum(grams[0].values()), 0
    padded = ["\n"] + tokens(asked)
    for i in range(1, len(padded)):
        p = (grams[0][(padded[i],)] - 0.75) / total if (padded[i],) in grams[0] else 0.75 * len(grams[0]) / total
        for n in (1, 2):
            context = tuple(padded[i - n:i]) if i >= n else None
            children = [c for g, c in grams[n].items() if g[:-1] == context]
            if children:
                p = 0.75 * len(children) / sum(children) * p + max(grams[n][context + (padded[i],)] - 0.75, 0) / sum(children)
        out += math.log10(p)
    return out


@pytest.mark.parametrize("tokens", [50, 2_000_000])
def test_scores_equal_a_plain_trigram_model(corpus, tokens):
    train = corpus.where("doc_id < 60")
    texts = [r.text for r in train.collect()]
    model = ngram_model.NgramModel(train, range_tokens=tokens)
    assert (len(model.levels[2]) > 5) == (tokens == 50)
    for r in model.score(corpus.where("doc_id between 50 and 70 or doc_id between 400 and 403")).collect():
        assert r.score == pytest.approx(_plain_score(texts, r.text), abs=0.04 * r.n_tokens)


def test_no_training_text(corpus):
    model = ngram_model.NgramModel(corpus.limit(0))
    rows = model.score(corpus.limit(5)).collect()
    assert model.tokens == 0 and {r.n_known for r in rows} == {0}
