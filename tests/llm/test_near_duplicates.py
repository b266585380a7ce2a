"""SimHash groups against all pairs of small tables."""

import random

import xxhash

from questlake.llm.components import connected_components
from questlake.llm.near_duplicates import close_fingerprints, keep_one_of_each_group, near_duplicate_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {k: {k} for k in prints}
    for a in prints:
        for b in prints:
            if group[a] is not group[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    return {k: min(g) for k, g in group.items()}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(30):  # texts made up for the test, each with some edited copies
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([1, 2, 3, 40, 400, 900]))]
        for _ in range(rng.randrange(1, 7)):
            texts.append(" ".join(words).upper() if rng.random() < 0.3 else "\n".join(words))
            words[rng.randrange(len(words))] = "edited"
    texts += [None, "", " \t", "one", "ONE", "Ä b", "ä b"]
    rows = list(enumerate(texts, 10))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert all(len(r.fingerprint) == 16 for r in got)
    groups = plain_groups(prints)
    assert {r.doc_id: r.component_id for r in got} == groups
    assert 30 < len(set(groups.values())) < len(rows) - 20


def test_close_pairs_equal_all_pairs(spark):
    rng = random.Random(6)
    prints = {0, 1, 3, 7, 15, 2**64 - 1, 2**64 - 2, 2**63}
    for _ in range(60):
        x = rng.getrandbits(64)
        prints |= {x ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(6)}
    signed = sorted(x - (x >> 63 << 64) for x in prints)
    table = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    for most in range(5):
        got = {tuple(r) for r in close_fingerprints(table, most).collect()}
        assert got == {(a, b) for a in signed for b in signed
                       if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= most}


def test_components_of_chain_star_and_ring(spark):
    order = list(range(400))
    random.Random(7).shuffle(order)
    links = [(order[i], order[i + 1]) for i in range(299)] + [(order[300], x) for x in order[301:350]]
    links += [(order[350 + i], order[350 + (i + 1) % 50]) for i in range(50)] + [(1, 1)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()))
    assert found == {n: min(order[a:b]) for a, b in ((0, 300), (300, 350), (350, 400)) for n in order[a:b]}


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(4, long, "a"), (3, long, "b"), (3, long, "c"), (None, long, "d"), (9, "other words here", None), (7, None, "e"), (8, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    out = keep_one_of_each_group(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text == long) for r in out.collect()) == [(3, True), (7, False), (9, False)]
    assert near_duplicate_groups(docs.limit(0)).count() == keep_one_of_each_group(docs.limit(0)).count() == 0


def test_every_group_keeps_one_row_when_ids_are_shared_or_missing(spark):
    texts = [" ".join(f"{c}{i}" for i in range(60)) for c in "abcd"]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (None, texts[0]),
            (None, texts[2]), (None, texts[2]), (None, texts[3])]
    out = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, out.collect()), key=lambda r: r[1]) == list(zip((1, 1, None, None), texts))
