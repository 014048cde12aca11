import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from cumulus.llm import decontamination, line_quality, simhash


def _repeated(words):
    windows = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)})


def test_quality_measures_equal_a_plain_count(docs):
    for r in line_quality.judge_documents(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert r.n_words == len(words)
        assert r.word_chars == sum(map(len, words))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == _repeated(words)
        assert r.base_failed == (len(words) < 50 or 2 * _repeated(words) > len(words))
    assert line_quality.judge_documents(docs.limit(0)).count() == 0


def test_frequent_lines_go_and_depleted_documents_fail(spark):
    rng = random.Random(1)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**9):x}z" for _ in range(n))
    notice = "Please accept our terms " + "and all the conditions of use listed on this page " * 4
    rows = [(i, "h", f"{fresh(60)}\n  {notice.upper()}\n{fresh(5)}") for i in range(40)]
    rows += [(100, "h", f"{notice}\n{fresh(20)}"), (101, "other", f"{notice}\n{fresh(60)}")]
    copied = "\n".join(fresh(30) for _ in range(4))
    rows += [(200 + i, "h", copied) for i in range(30)]
    out = {r.doc_id: r for r in line_quality.judge_documents(
        spark.createDataFrame(rows, "doc_id int, source string, text string")).collect()}
    assert all("TERMS" not in out[i].clean_text and out[i].kept for i in range(40))
    assert not out[100].kept
    assert "terms" in out[101].clean_text
    assert all(out[200 + i].kept and out[200 + i].clean_text == copied for i in range(30))


def test_near_copies_are_not_boilerplate(spark):
    rng = random.Random(3)
    fresh = lambda n: [f"w{rng.randrange(10**9):x}z" for _ in range(n)]
    notice = " ".join(fresh(12))
    rows = [(i, "h", "\n".join([" ".join(fresh(70)), notice])) for i in range(300)]
    original = [fresh(20) for _ in range(5)]
    for i in range(40):
        lines = [list(line) for line in original]
        if i:
            lines[i % 5][i % 20] = f"changed{'abcdefgh'[i // 5]}"
        rows.append((1000 + i, "h", "\n".join([*map(" ".join, lines), notice])))
    out = line_quality.judge_documents(spark.createDataFrame(rows, "doc_id int, source string, text string")).collect()
    assert len(out) == 340 and all(r.kept for r in out)
    text = {i: t for i, _, t in rows}
    assert all(r.clean_text == text[r.doc_id].rpartition("\n")[0] for r in out)


def _groups(prints, distance):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(prints))]


def _simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs):
    rows = simhash.near_duplicates(docs).collect()
    small = [r for r in docs.collect() if len(r.text or "") < 5000]
    found = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count()
    for r in small:
        assert found[r.doc_id].fingerprint % 2**64 == _simhash(r.text)
    ids = sorted(i for i in found if i is not None)
    groups = _groups([found[i].fingerprint % 2**64 for i in ids], 3)
    assert [found[i].component_id for i in ids] == [ids[g] for g in groups]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("homes", [20_000, 5])
def test_links_join_dense_clusters_and_chains(spark, homes):
    rng = np.random.default_rng(3)
    prints = set()
    for centre in rng.integers(0, 2**63, 40, dtype=np.uint64).tolist():
        at = centre
        for _ in range(12):
            for bit in rng.choice(64, rng.integers(1, 5), replace=False).tolist():
                at ^= 1 << bit
            prints.add(at)
    prints = sorted(prints)
    points = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint bigint")
    roots = {r.node % 2**64: r.root % 2**64 for r in simhash.components(simhash.links(points, anchor_homes=homes)).collect()}
    want, got = defaultdict(set), defaultdict(set)
    for p, g in zip(prints, _groups(prints, 3)):
        want[g].add(p)
        got[roots.get(p, p)].add(p)
    assert sorted(map(sorted, want.values())) == sorted(map(sorted, got.values()))


def test_one_of_each_group_keeps_the_first(docs):
    groups = simhash.near_duplicates(docs).where("doc_id is not null").collect()
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({r.component_id for r in groups})
    assert ids.count(None) == 1


def test_one_of_each_group_with_shared_and_missing_ids(spark):
    one, two, three = ("alpha beta gamma delta " * 9, "one two three four five " * 9, "red green blue " * 9)
    rows = [(1, one, "a"), (1, two, "a"), (2, two, "b"), (None, one, "c"), (None, three, "c"), (3, None, "d"),
            (4, "", "d"), (5, one, "e"), (1, one, "a")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id int, text string, text_hash string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, one, "a"), (1, two, "a"), (None, three, "c"), (3, None, "d")], key=str)
    assert simhash.one_of_each_group(kept.limit(0)).count() == 0


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _hits(text, items, length=10):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        own = _words(item_text)
        n = min(length, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return words, hit, sorted(found)


@pytest.fixture(scope="module")
def contaminated(spark, sf_small, texts):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()][:12]
    items += [(900, "Zwölf kurze Wörter"), (901, None), (902, "..."), (903, items[0][1]), (None, "zz yy")]
    rng = random.Random(5)
    rows = []
    for i, text in enumerate(texts[:60] + texts[-12:]):
        if text and i % 3 == 0:
            item = _words(rng.choice(items[:12])[1])
            at = rng.randrange(len(text) + 1)
            text = f"{text[:at]} -- {' / '.join(item[2:2 + rng.randrange(8, 25)]).upper() if i % 2 else '; '.join(item)} {text[at:]}"
        rows.append((i, text, i))
    rows += [(80, "so: ZWölf, kurze\nWörter!", 0), rows[0], (81, "w " * 2040 + items[1][1] + " w" * 3000, 0), (None, items[2][1], 1)]
    return (spark.createDataFrame(rows, "doc_id bigint, text string, start int"),
            spark.createDataFrame(items, "item_id bigint, text string"), rows, items)


def test_benchmark_hits_equal_a_plain_search(contaminated):
    docs, items, rows, plain = contaminated
    found = {(r.hit_id, r.hit_text): r for r in decontamination.benchmark_hits(docs, items).collect()}
    by_id = {i: r for (i, _), r in found.items()}
    for doc_id, text, _ in rows:
        _, hit, ids = _hits(text, [i for i in plain if i[0] is not None])
        spans = {w for s in by_id[doc_id].spans for w in range(s.start, s.end)} if doc_id in by_id else set()
        assert spans == hit
        assert (by_id[doc_id].item_ids if hit else []) == ids


def test_decontamination_removes_documents_or_spans(contaminated):
    docs, items, rows, plain = contaminated
    clean = {i for i, text, _ in rows if not _hits(text, plain)[1]}
    assert {r.doc_id for r in decontamination.decontaminate(docs, items).collect()} == clean
    cut = decontamination.decontaminate(docs, items, remove="spans")
    assert cut.columns == docs.columns and cut.count() == len(rows)
    texts = {r.doc_id: r.text for r in cut.collect()}
    for i, text, _ in rows:
        words, hit, _ = _hits(text, plain)
        assert _words(texts[i]) == [w for k, w in enumerate(words) if k not in hit]
        assert i not in clean or texts[i] == text
    assert decontamination.decontaminate(docs, items.limit(0)).count() == len(rows)
    assert decontamination.decontaminate(docs.limit(0), items).count() == 0


