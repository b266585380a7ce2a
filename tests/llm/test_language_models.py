"""Language models: chances, and accuracy on documents held out of learning."""

import os
import zlib

import numpy as np
import pyarrow as pa

from questlake.llm.language_models import END, LanguageModels, Scorer, _groups, _slots, count_groups, held_out_predictions, identify, learn


def test_chances_of_next_characters_add_up_to_one(spark):
    texts = [("xx", "abba abab"), ("xx", "ba Baba, 12 a-b"), ("yy", "cab")]  # made up for the test
    models = LanguageModels.from_counts(count_groups(spark.createDataFrame(texts, "lang string, text string"), "text", "lang"))
    assert models.languages == ["xx", "yy"]
    before = models.bits(["ab"])[0]

    def chance(word, n):
        """Of the word's n-th character, after those before it."""
        keys, _ = _groups([word])
        value = np.full(2, 1 / 65536)
        for m, (slots, part, contexts, rest) in enumerate(models.levels, 1):
            group = keys[n:n + 1] & np.uint64(2**(16 * m) - 1)
            at = np.flatnonzero(contexts == _slots(group >> np.uint64(16)))
            value = value * (rest[at[0]] if len(at) else 1)
            at = np.flatnonzero(slots == _slots(group))
            value = value + (part[at[0]] if len(at) else 0)
        return value
    total = sum(chance("ab" + c, 2) for c in "abc" + END) + (65536 - 4) * chance("abz", 2)
    assert np.allclose(total, 1, atol=1e-3)
    assert np.allclose(before[:2], -sum(np.log2(chance("ab", n)) for n in range(3)), atol=1e-3) and before[2] == 3


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = held_out_predictions(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == docs.count()
    held = [r for r in rows if r.held_out and r.lang_pred != "und"]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert sum(r.lang_pred == r.lang for r in held) > 0.97 * len(held) > 100
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, "a"), (1, "12 ... \n", "b"), (2, "½ ² Ⅷ", None), (3, "le x", "fr")], "doc_id long, text string, lang string")
    out = held_out_predictions(docs).collect()
    assert {r.doc_id: (r.lang_pred, r.score) for r in out if r.doc_id != 3} == {None: ("und", 0), 1: ("und", 0), 2: ("und", 0)}
    assert held_out_predictions(docs.limit(0)).count() == 0
    nothing = learn(docs.limit(0), docs.limit(0))
    assert [r.lang_pred for r in identify(docs, nothing).collect()] == ["und"] * 4
    assert isinstance(count_groups(docs, "text", "lang"), pa.Table)


def test_words_and_groups_are_worked_out_once(spark, monkeypatch):
    texts = [("xx", "abba abab"), ("yy", "cab")]  # made up for the test
    models = LanguageModels.from_counts(count_groups(spark.createDataFrame(texts, "lang string, text string"), "text", "lang"))
    asked, group_bits = [], models.group_bits
    monkeypatch.setattr(models, "group_bits", lambda keys: asked.extend(keys.tolist()) or group_bits(keys))
    scorer = Scorer(models)
    totals = scorer.totals(["Abba, (abba) abba!", "", "12 «cab»", "abba cab"])
    assert np.allclose(totals[0], 3 * models.bits(["abba"])[0]) and not totals[1].any()
    assert np.allclose(totals[3], models.bits(["abba"])[0] + totals[2]) and len(scorer.memory) == 3
    assert len(asked) == len(set(asked))
