"""Benchmark search against a plain scan of every window."""

import hashlib
import random
import re

import numpy as np

from questlake.llm import decontamination
from questlake.llm.decontamination import benchmark_matches, contamination_report, drop_contaminated
from questlake.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    out = {}
    for doc, text in docs:
        words, hit, names = words_of(text), set(), set()
        for item, phrase in items:
            own = words_of(phrase)
            size = min(13, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(str(item))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out[doc] = (len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words))
    return out


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    for size, symbols in ((1, 2), (300, 3), (2000, 40), (500, 2)):
        text = rng.integers(1, symbols, size)
        index = FMIndex(text)
        for length in (1, 2, 5):
            phrase = text[size // 2:size // 2 + length]
            low, high = index.search(np.array([np.append(np.zeros(5 - len(phrase), int), phrase)]), np.array([len(phrase)]))
            found = sorted(index.locate(np.arange(low[0], high[0])).tolist())
            assert found == [i for i in range(size - len(phrase) + 1) if (text[i:i + len(phrase)] == phrase).all()]


def test_report_equals_plain_scan(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: rng.choice(["Der", "the", "of", "ñandú", "x9", "ein-zwei"]) + rng.choice(["", "", ",", "!"])
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 12, 13, 14, 40])))) for i in range(30)]
    items += [(30, None), (31, "!!"), (32, items[4][1]), (7, items[5][1]), (33, "lone9word")]
    docs = []
    for i in range(150):  # texts made up for the test
        words = [word() for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(3)):
            own = rng.choice(items)[1] or ""
            words.insert(rng.randrange(len(words) + 1), own[rng.randrange(9):].upper() if rng.random() < 0.5 else own)
        docs.append((i, " ".join(words)))
    docs += [(200, None), (201, ""), (202, "..."), (203, "LONE9WORD " * 700)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = plain(docs, items)
    assert {r[0]: tuple(r)[1:] for r in contamination_report(table, bench).collect()} == want
    assert 20 < sum(r[-1] for r in want.values()) < 140
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 700)  # the same in several blocks
    assert {r[0]: tuple(r)[1:] for r in contamination_report(table, bench).collect()} == want


def test_contaminated_rows_go_and_others_stay_as_they_are(spark):
    phrase = " ".join(f"q{i}" for i in range(13))
    rows = [(1, f"so {phrase} it is", "a"), (1, phrase + " z" * 300, "b"), (None, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    bench = spark.createDataFrame([(None, phrase)], "item_id long, text string")
    out = drop_contaminated(docs, bench)
    assert out.columns == docs.columns
    assert sorted(r.items for r in out.collect()) == ["b", "c"]
    assert [tuple(map(tuple, r.spans)) for r in benchmark_matches(docs, bench).where("row.items = 'a'").collect()] == [((1, 14),)]
    assert drop_contaminated(docs, bench.limit(0)).count() == 3
    assert contamination_report(docs.limit(0), bench).count() == 0
