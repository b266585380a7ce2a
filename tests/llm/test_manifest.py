"""The manifest's digests and proofs, against a tree that is built by hand."""

import hashlib

from pyspark.sql import functions as F

from questlake.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(digests):
    """The last digest, and for each leaf its siblings on the way there."""
    paths, where = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, at in enumerate(where):
            run = digests[at // 16 * 16:at // 16 * 16 + 16]
            paths[leaf] += [d for i, d in enumerate(run) if i != at % 16]
        digests = [_hash(*digests[i:i + 16]) for i in range(0, len(digests), 16)]
        where = [at // 16 for at in where]
    return digests[0], paths


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = _tree([trees[g][0] for g in names])
    return sorted(((known, i, leaf, trees[g][0], root, _hash(*path, *above[n])) for n, g in enumerate(names)
                   for (known, i, leaf), path in zip(sorted(groups[g]), trees[g][1])))


SCHEMA = "doc_id long, source string, text string, low string"


def _rows():
    sizes = {"web": 300, None: 17, "": 16, "books": 1, "Ärzte": 2, "z": 33}
    texts = [None, "", "Text", "long " * 5000, "É"]
    rows = [(i, g, texts[i % 5], "x") for n, (g, size) in enumerate(sizes.items()) for i in range(n * 1000, n * 1000 + size)]
    return rows + [(None, "web", "a", "x"), (None, "web", "b", "x"), (5, "web", None, "x"), (5, "web", None, "x")] + [
        (9000 + i, f"site {i}", "one", "x") for i in range(40)]


def test_proofs_equal_a_tree_built_by_hand(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    proofs = manifest.prove(docs, docs.columns)
    got = proofs.select(F.col("doc_id").isNotNull(), F.coalesce("doc_id", F.lit(0)), "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")))
    assert sorted(map(tuple, got.collect())) == _expected(rows)
    assert not proofs.where(manifest.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count()


def test_a_changed_copy_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], f"Text {i}", f"Text {i}" if i % 3 else "text") for i in range(60)], SCHEMA)
    proofs = manifest.prove(docs, ["doc_id", "text"], received={"text": "low"})
    faithful = manifest.folded(F.col("received_leaf"), F.col("proof")) == F.col("root")
    assert {r[0] for r in proofs.where(faithful).select("doc_id").collect()} == {i for i in range(60) if i % 3}


def test_no_rows_and_one_row(spark):
    assert manifest.prove(spark.createDataFrame([], SCHEMA), ["text"]).count() == 0
    row = manifest.prove(spark.createDataFrame([(1, None, None, "x")], SCHEMA), ["text"]).first()
    assert row.leaf == row.subroot == row.root == _leaf([None]) and row.proof == []
