"""Passage removal against a plain dictionary of windows."""

import hashlib
import random

from questlake.llm.repeated_passages import passage_digests, remove_repeated_passages, repeated_spans


def plain(rows, window):
    """(words, removed, kept) of each row by comparing every window with all before it."""
    seen, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i:i + window]), (doc, i)) != (doc, i):
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts(seed, documents=160):
    """Texts made up for the test: shared passages, copies, loops and short or empty rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "the", "Straße", "x" * 30]) if rng.random() < 0.5 else f"w{rng.randrange(4000)}"
    passages = [[word() for _ in range(rng.randrange(15, 90))] for _ in range(12)]
    texts = []
    for _ in range(documents):
        words = []
        for _ in range(rng.randrange(6)):
            words += rng.choice(passages)[rng.randrange(5):] if rng.random() < 0.5 else [word() for _ in range(rng.randrange(40))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += [None, "", "  ", "a " * 500, "a b " * 300, "a b c " * 100, "a b " * 40, texts[0], texts[0], texts[3]]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_plain_search(spark):
    for seed, window in ((1, 20), (2, 7)):
        rows = made_up_texts(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = {r.doc_id: tuple(r)[1:] for r in passage_digests(docs, window=window).collect()}
        assert got == plain(rows, window)
        assert sum(r[1] for r in got.values()) > 1000


def test_other_columns_repeated_ids_and_empty_tables(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(1, "x", long, 1), (1, "x", long, 2), (2, None, "a  b", 3), (3, "y", f"new {long} end", 4), (None, "z", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, path string, text string, start long")
    out = remove_repeated_passages(docs)
    assert out.columns == docs.columns
    assert {r.start: r.text for r in out.collect()} == {1: long, 2: long, 3: "a  b", 4: "new end", 5: None}
    assert repeated_spans(docs.limit(0)).count() == 0
    assert passage_digests(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_keep_their_own_words(spark):
    passage = [f"w{i}" for i in range(25)]
    looped = " ".join([*passage, "between", *passage, "end"])
    others = [" ".join(f"{c}{i}" for i in range(n)) for c, n in (("x", 60), ("y", 10))]
    for doc in (None, 7):
        rows = [(doc, t) for t in (looped, looped, *others, None)] + [(9, " ".join(["new", *passage]))]
        out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
        once = " ".join([*passage, "between", "end"])
        assert sorted(map(tuple, out.collect()), key=str) == sorted(
            [(doc, t) for t in (once, once, *others, None)] + [(9, "new")], key=str)
