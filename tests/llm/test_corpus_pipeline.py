import os

import numpy as np

import corpus_pipeline


def test_one_of_many_copies_is_packed(spark, scratch_dir):
    """Made-up documents: a group of exact copies between single ones."""
    rng = np.random.default_rng(5)
    syllables = ["ka", "lo", "mi", "ter", "sun", "vel", "dra", "pon"]
    word = lambda: "".join(rng.choice(syllables, 3))
    text = lambda: "\n".join(" ".join(["The", *(word() for _ in range(25)), "and", word()]) + "." for _ in range(8))
    copied = text()
    texts = [text() if i % 10 == 0 else copied for i in range(60)]
    rows = [(i, x, "en", "web", len(x)) for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    items = spark.createDataFrame([(0, text())], "item_id long, text string")
    items.write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert packed == {1, *range(0, 60, 10)}
