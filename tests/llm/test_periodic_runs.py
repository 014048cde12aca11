import random

import pytest

from cumulus.llm import periodic_runs


def _longest_lyndon(ranks):
    n = len(ranks)
    lyndon = lambda u: all(u < u[k:] for k in range(1, len(u)))
    return [max(j - i for j in range(i + 1, n + 1) if lyndon(ranks[i:j])) for i in range(n)]


def _runs(words, min_words, min_repeats):
    """Every maximal stretch with equal words ``q`` apart, for each smallest period ``q``."""
    found, n = set(), len(words)
    for q in range(1, n // min_repeats + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            has = lambda d: all(words[x] == words[x + d] for x in range(start, start + length - d))
            if i > start and length >= max(min_words, min_repeats * q) and not any(map(has, range(1, q))):
                found.add((start, length, q))
            i += i == start
    return sorted(found)


def _texts(rng, n):
    """Made-up texts of passages said once or many times over."""
    for _ in range(n):
        words = []
        while len(words) < rng.randrange(250):
            passage = [f"w{rng.randrange(rng.choice([2, 3, 50]))}" for _ in range(rng.randrange(1, 14))]
            words += (passage * rng.choice([1, 1, 3, 4, 9]))[:rng.randrange(1, 90)]
        yield words


def test_groups_give_the_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(500):
        drawn = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(20))]
        number = {v: i for i, v in enumerate(sorted(set(drawn)))}
        ranks = [number[v] for v in drawn]
        assert periodic_runs.lyndon_lengths(ranks) == _longest_lyndon(ranks)


@pytest.mark.parametrize("min_words, min_repeats", [(4, 2), (24, 3)])
def test_runs_equal_a_plain_search(min_words, min_repeats):
    for words in _texts(random.Random(2), 150):
        coded = [w.encode() for w in words]
        assert [tuple(r) for r in periodic_runs.text_runs(coded, min_words, min_repeats).tolist()] \
            == _runs(words, min_words, min_repeats)


def test_collapsed_texts_keep_each_passage_once(spark):
    texts = [" ".join(w) for w in _texts(random.Random(3), 60)]
    texts += [None, "", " \n", "a", "so " * 30, "x " * 3 + "on and " * 20 + "end", "long \t" * 100_000]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(5, texts[5], "own")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string").repartition(4)
    found = periodic_runs.find_runs(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    for r in found:
        words = (r.text or "").split()
        runs = [tuple(x) for x in r.runs]
        if len(words) < 1000:
            assert runs == sorted(_runs(words, 24, 3), key=lambda x: (x[0], x[2]))
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_repeats_most_often(spark):
    text = " ".join(["a b"] * 13 + ["c"] + ["d e f"] * 20 + ["g"] + ["h i j"] * 20)
    rows = {r.doc_id: r for r in periodic_runs.document_runs(
        spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (3, 27, 60, 3, 20000)
    assert (rows[2].n_runs, rows[2].start, rows[2].exponent_milli) == (0, None, None)
