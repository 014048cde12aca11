"""The whole pipeline on documents made up for the test, odd ones among them."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, source string, n_chars bigint"
BENCHMARK = "item_id string, text string"


def _run(spark, folder, rows, items):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, BENCHMARK).write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(5)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    item, copied = fresh(15), fresh(80)
    texts = {i: fresh(70 + i) for i in range(20)}
    texts |= {30: copied, 31: copied, 32: copied, 40: f"{fresh(60)} {item} {fresh(20)}", 41: "too short",
              42: "again and again " * 40, 43: None, 44: "", 45: fresh(5000)}
    rows = [(i, t, "host" if i % 4 else None, len(t or "")) for i, t in texts.items()]
    pieces = _run(spark, tmp_path, rows + [rows[3]], [("a", item), ("b", None), ("c", "")])
    kept = {r.doc_id for r in pieces}
    assert kept - {30, 31, 32} == {*range(20), 45}
    assert len(kept & {30, 31, 32}) == 1
    for i in kept:  # each token of a document that is kept lies in one piece, a repeated row counting once
        end = 0
        for r in sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start):
            assert r.start == end
            end += r.length
        assert end == r.doc_tokens


def test_no_documents_give_no_pieces(spark, tmp_path):
    assert _run(spark, tmp_path, [], []) == []
