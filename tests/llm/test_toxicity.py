import os
import random

import numpy as np
from pyspark.sql import functions as F

from cumulus.llm import toxicity


def test_label_model_outvotes_wrong_marks():
    rng = np.random.default_rng(5)
    truth = rng.random(4000) < 0.2
    hit, alarm = np.array([0.7, 0.6, 0.8, 0.5, 0.05]), np.array([0.02, 0.01, 0.05, 0.01, 0.05])
    votes = (rng.random((4000, 5)) < np.where(truth[:, None], hit, alarm)).astype(np.uint8)
    votes = np.hstack([votes, votes[:, [3]], votes[:, [3]]])
    marks = (truth ^ (rng.random(4000) < 0.1)).astype(np.float32)
    model = toxicity.fit_label_model(votes, marks)
    assert ((model.posterior > 0.5) == truth).mean() > 0.97 > (marks == truth).mean()
    assert np.abs(model.on_toxic[:5] - hit).max() < 0.06 and np.abs(model.on_other[:5] - alarm).max() < 0.03
    assert model.weight[3] < 0.5 < model.weight[0]


def test_held_out_labels_are_predicted(spark, data_root):
    """Scores part the texts whose labels were not used; a few marks in the table are noise."""
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity.document_toxicity(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = scored.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()
    caught = {r.toxic: r.p for r in rows}
    assert caught[1] > 0.85 and caught[0] < 0.01


def test_unseen_words_of_abuse_are_learnt(spark):
    """Made-up texts: the words of abuse share invented stems and are in no list."""
    rng = random.Random(6)
    plain = lambda n: [f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(400)}x" for _ in range(n)]
    letters = lambda: "".join(rng.choice("aeioulnrst") for _ in range(4))
    rows = []
    for i in range(900):
        words = ["".join(c if c.isalpha() else chr(97 + int(c)) for c in w) for w in plain(rng.randrange(60, 300))]
        toxic = i % 8 == 0
        if toxic:
            words += [rng.choice(["zurgh", "quibb"]) + letters() for _ in range(len(words) // 25)]
            rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int").repartition(4)
    sample = toxicity.labelled_sample(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic"))
    scores = toxicity.score_texts(table, toxicity.train(sample)).where("doc_id >= 600").collect()
    assert np.mean([(r.score > 0.7) == (r.toxic == 1) for r in scores]) > 0.98


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "you idiot, what a pathetic clown", "c"), (3, "you idiot, what a pathetic clown", "c"),
            (None, "a quiet day by the sea", None), (5, "word " * 200_000, "d")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score string")
    labels = spark.createDataFrame([], "doc_id int, toxic int")
    for marks in (labels, spark.createDataFrame([(1, 0), (3, None), (None, 1)], labels.schema)):
        model = toxicity.train(toxicity.labelled_sample(docs, marks))
        found = toxicity.score_texts(docs, model).collect()
        assert len(found) == 6 and all(0 <= r.score <= 1 for r in found)
        assert {r.doc_id for r in found if r.score >= 0.7} == {3}
        assert toxicity.score_texts(docs.limit(0), model).count() == 0
