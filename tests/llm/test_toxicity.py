"""The classifier chain on held-out labelled documents."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from questlake.llm import toxicity
from questlake.llm.toxicity import ToxicityChain, learn_toxicity, score_toxicity


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    chain = learn_toxicity(docs, labels.where("doc_id % 4 != 0"), ["quality", "toxic"])
    scored = score_toxicity(docs.join(labels, "doc_id").where("doc_id % 4 = 0"), chain)
    rows = scored.selectExpr("row.toxic", "scores[1] > 0.5 AS found").collect()
    toxic = [r.found for r in rows if r.toxic]
    clean = [r.found for r in rows if not r.toxic]
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.005 and len(toxic) > 50


def test_later_categories_use_earlier_ones():
    rng = random.Random(15)
    texts, labels = [], []
    for _ in range(900):  # made up for the test: the second category follows the first with "x" in the text
        first, x = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join(["bad" if first else "good", "x" if x else "y", rng.choice("uvw")]))
        labels.append((first, first and x))
    chain = ToxicityChain.fit(texts, np.array(labels, float), ["first", "second"])
    assert abs(chain.extra[1][1]) > 0.1
    assert (chain.score(["bad x u", "bad y v", "good x", ""])[:3] > 0.5).tolist() == [[True, True], [True, False], [False, False]]


def test_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (None, "", 2.0), (2, "z" * 100_000, None)], "doc_id long, text string, scores double")
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, None), (None, 1)], "doc_id long, toxic int")
    for own in (labels, labels.limit(0)):
        out = score_toxicity(docs, learn_toxicity(docs, own, ["toxic"])).collect()
        assert len(out) == 3 and all(0 <= r.scores[0] <= 1 for r in out)
    assert all(r.scores[0] < 0.01 for r in out)  # nothing was learned, so nothing is rejected
    assert score_toxicity(docs.limit(0), learn_toxicity(docs, labels, ["toxic"])).count() == 0


def test_words_deep_in_long_runs_count():
    rng = random.Random(8)
    # Text made up for the test: random characters, with the telling word after the sixth.
    for letters, telling in (("".join(map(chr, range(0x4E00, 0x4F00))), "\u9b5a\u9ce5"), ("abcdefghijklmnop", "zuzuzu")):
        run = lambda n: "".join(rng.choices(letters, k=n))
        texts = [run(9) + (telling if i % 2 else run(len(telling))) + run(4) for i in range(240)]
        labels = np.arange(240)[:, None] % 2
        scores = ToxicityChain.fit(texts[:160], labels[:160], ["told"]).score(texts[160:])
        assert ((scores > 0.5) == labels[160:]).all()


def test_many_labels_of_other_documents_do_not_matter(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 100)
    docs = spark.createDataFrame([(i, "vile words" if i % 2 else "kind words") for i in range(60)], "doc_id long, text string")
    docs = docs.withColumn("text", F.concat_ws(" ", "text", F.col("doc_id").cast("string")))
    labels = spark.range(40_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    scored = score_toxicity(docs, learn_toxicity(docs, labels, ["toxic"])).collect()
    assert all((r.scores[0] > 0.5) == r.row.doc_id % 2 for r in scored)
