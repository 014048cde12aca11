import random
import re
from collections import Counter, defaultdict

from cumulus.llm import phrases


def _plain(rows, min_count, best):
    """The same phrases by counting every contiguous group of words."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        held, longer, found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}, Counter(), []
        for p, a in held.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        for p, a in held.items():
            if not (longer[p] and 100 * longer[p] >= 80 * a):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def _check(spark, rows, **limits):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, words string").repartition(5)
    found = phrases.collocations(docs, **limits)
    assert sorted(map(tuple, found.collect())) == _plain(rows, limits["min_count"], limits["phrases"])


def test_phrases_equal_a_plain_count(spark):
    rng, rows = random.Random(4), []
    common = "New York|the end of the day|Él no|of the|ΣΑΣ ß|a b c d e".split("|")
    for i in range(400):
        parts = [rng.choice(common) if rng.random() < 0.5 else f"w{rng.randrange(30)}" for _ in range(rng.randrange(40))]
        text = "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ". ", "\n", "!?", "\xa0"]) for p in parts)
        rows.append((rng.choice(["en", "en", None, "und", "de"]), text))
    rows += [("en", None), ("en", ""), (None, ".,;"), ("xx", "one two"), ("en", "again and again " * 5000)] + [rows[0]] * 9
    _check(spark, rows, min_count=6, phrases=40)
    _check(spark, rows, min_count=1, phrases=10_000)


def test_no_rows_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
