import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cumulus.llm import packing, sharding, token_counts


def test_token_counts_equal_the_library(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text[:80]
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_packed_pieces_restore_every_document(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, packing.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for row in docs.dropDuplicates(["doc_id"]).collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids + [packing.END_ID]
        got = sorted(documents[row.doc_id])
        assert {n for _, _, n in got} == {len(want)}
        if row.doc_id == 3:  # three rows, which may be cut at different places
            assert sum(len(ids) for _, ids, _ in got) == 3 * len(want)
            assert all(ids == want[start:start + len(ids)] for start, ids, _ in got)
        else:
            assert [i for _, ids, _ in got for i in ids] == want
    padding = 0
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.WINDOW
        padding += 0 if at & (at - 1) == 0 else packing.WINDOW - at
    assert padding == 0
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_fill_window_is_as_full_as_any_choice():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 40, rng.integers(1, 9)).tolist()
        best = max(s for m in range(1 << len(lengths))
                   if (s := sum(x for k, x in enumerate(lengths) if m >> k & 1)) <= 50)
        chosen = packing.fill_window(Counter(lengths), 50)
        assert sum(chosen) == best and not Counter(chosen) - Counter(lengths)


def test_shards_are_exact_and_keep_all_rows(docs):
    out = sharding.shuffle_into_shards(docs.withColumnRenamed("n_words", "slot"), shards=7, block_rows=10)
    rows = out.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[k]) for k in range(7)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_documents_are_dealt_with_their_texts(spark, sf_small, monkeypatch):
    dealt, shuffle = [], sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda df: dealt.append(df.columns) or shuffle(df))
    out = sharding.document_shards(spark, sf_small)
    texts = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    assert dealt == [["doc_id", "text"]]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in out.collect()) == sorted(
        (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in texts)


def test_matrix_rows_sum_to_the_blocks_and_follow_the_uniform_law():
    rows, room = np.array([5, 0, 7, 4]), np.array([6, 6, 4])
    for seed in range(50):
        matrix = np.array([sharding.matrix_row(t, rows, room, seed) for t in range(4)])
        assert (matrix.sum(axis=0) == room).all() and (matrix.sum(axis=1) == rows).all()
    mean = np.mean([sharding.matrix_row(2, rows, room, seed) for seed in range(3000)], axis=0)
    assert np.allclose(mean, 7 * room / 16, atol=0.1)


def test_draws_from_very_many_rows_follow_the_same_law(monkeypatch):
    for good, bad, n in [(7, 5, 6), (40, 300, 25), (200, 3, 190), (1, 900, 450)]:
        first, chances = sharding._chances(good, bad, n)
        exact = [math.comb(good, k) * math.comb(bad, n - k) / math.comb(good + bad, n)
                 for k in range(first, first + len(chances))]
        assert sum(exact) == pytest.approx(1) and chances / chances.sum() == pytest.approx(exact)
    rng = np.random.default_rng(1)
    draws = np.array([sharding._draw(rng, 200_000, 10**13, 10**12) for _ in range(2000)])
    assert abs(draws.mean() - 20_000) < 15 and 125 < draws.std() < 143
    monkeypatch.setattr(sharding, "_EXACT_BELOW", 0)
    rows, room = np.array([400, 0, 7, 93]), np.array([100, 250, 150])
    sent = np.array([sharding.matrix_row(t, rows, room) for t in range(4)])
    assert (sent.sum(axis=0) == room).all() and (sent.sum(axis=1) == rows).all()
