"""The pipeline's filtering stages keep clean documents with all their columns."""

from __future__ import annotations

import random

import corpus_pipeline


def test_extra_columns_come_through(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randrange(2, 8))) for _ in range(300)]
    # Made-up prose with a repeated text and one of a single word; the last columns have names that stages use themselves.
    texts = {i: " ".join(rng.choice(words) for _ in range(120)) + "." for i in range(30)}
    texts |= {30: texts[0], 31: "word " * 200}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), f"g{i}", i, "w") for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long, gone string, "
                                 "row_key int, `without` string")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.staged(stage(spark, docs, ""), name)
    assert {tuple(r) for r in docs.collect()} == {(i, texts[i], "en", "s", len(texts[i]), f"g{i}", i, "w") for i in range(30)}
