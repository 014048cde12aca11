import os

import pytest


@pytest.fixture(scope="session")
def texts(spark, sf_small):
    """The whole texts of the smallest documents table, and odd ones."""
    rows = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("text").collect()
    return [r.text for r in rows] + [
        None, "", " ", "\n\n", "a", "A b", "x y", "it's  We'LL 12345 ΙΣ Été é ½\n\n \t z ",
        "stop <|endoftext|> go <|ENDOFTEXT|>", "你好 İx", "one two three " * 4000, "...,'' ''s 's"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents of those texts, two rows repeated and one without id, in several partitions."""
    rows = [(i, t, f"host{i % 3}" if i % 7 else None, 1.5) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words double").repartition(5)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
