"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf.  The leaves of a group (a source, say) stand in order of their ids, and
every ``FANOUT`` neighbours are hashed into one node until a single one remains.  These
last nodes, in the order of their groups, are the leaves of a tree of the same kind, whose
root stands for the whole dataset.

Nodes are labelled with the interval of leaf ranks that they cover.  At each level all
intervals start at multiples of one length, so a node finds the one that contains it by a
join on the group and that multiple.  What the parent's interval covers besides the node's
own is its siblings; those on the way to the root are a leaf's proof.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlake.llm.numbering import join_null_safe, numbered
from questlake.session import shared_dir
from questlake.sources.parquet import stored

FANOUT = 16


def leaf_digest(*values: Column) -> Column:
    """SHA-256, as hex text, of some values: ``-`` for null, else length in bytes, colon and text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root to which a leaf leads along its proof."""
    return F.aggregate(proof, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _with_proofs(nodes: DataFrame, parents: DataFrame | None, span: int) -> DataFrame:
    """``nodes`` (group, low, high, digest, ...) with ``top`` and ``proof``, taken over from parents that cover ``span`` leaves."""
    none = F.array().cast("array<struct<left: string, right: string>>")
    if parents is None:
        return nodes.withColumns({"top": F.col("digest"), "proof": none})
    parents = parents.select("group", F.floor(F.col("low") / span).alias("bucket"), F.struct("low", "high", "parts", "top", "proof").alias("parent"))
    inside = (F.col("parent.low") <= F.col("low")) & (F.col("high") <= F.col("parent.high"))

    def digests(beside: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(F.filter("parent.parts", beside), lambda part: part["digest"]), "")

    siblings = F.struct(digests(lambda part: part["high"] <= F.col("low")).alias("left"),
                        digests(lambda part: part["low"] >= F.col("high")).alias("right"))
    own = nodes.withColumn("bucket", F.floor(F.col("low") / span))
    # A group's last node has no parent.
    return join_null_safe(own, parents, ["group", "bucket"], "left", inside).select(
        *nodes.columns, F.coalesce("parent.top", "digest").alias("top"),
        F.when(F.col("parent").isNull(), none).otherwise(F.concat(F.array(siblings), "parent.proof")).alias("proof"))


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree of every group of ``leaves``, stored rows (group, nth, total, digest, ...).

    Returns the leaves with ``top``, the digest of their group's last node, and ``proof``; and
    a table (group, top) of all groups.
    """
    leaves = leaves.withColumns({"low": F.col("nth"), "high": F.col("nth") + 1})
    tallest = leaves.agg(F.max("total")).first()[0] or 0
    nodes, span, levels, tops = leaves, 1, [], [leaves.where("total = 1").select("group", "digest")]
    while span < tallest:
        below, span = span, span * FANOUT
        nodes = stored(
            nodes.where(F.col("total") > below).groupBy("group", "total", F.floor(F.col("low") / span).alias("bucket"))
            .agg(F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("parts"))
            .select("group", "total", F.element_at("parts", 1)["low"].alias("low"), F.element_at("parts", -1)["high"].alias("high"),
                    F.sha2(F.array_join("parts.digest", ""), 256).alias("digest"), "parts"), "nodes")
        levels.append((nodes, span))
        tops.append(nodes.where(F.col("total") <= span).select("group", "digest"))
    parents, width = None, 0
    for nodes, span in reversed(levels):
        parents, width = _with_proofs(nodes, parents, width), span
    return (_with_proofs(leaves, parents, width).drop("low", "high"),
            functools.reduce(DataFrame.union, tops).withColumnRenamed("digest", "top"))


def prove(rows: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source",
          received: dict[str, str] | None = None) -> DataFrame:
    """Per row: ``id_col``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``received_leaf``.

    The leaf is the digest of ``columns``; :func:`folded` along the proof gives the root again.
    ``received`` names, for some of the columns, another column that holds the value as it
    came back from a copy of the data; ``received_leaf`` is the digest with these values.
    It leads to the root just if the copy is faithful.

    Null values differ from empty ones.  A null group is a group and comes first, as do null
    ids; rows of a group that share an id stand in the order of their leaves.  No rows give
    an empty result.
    """
    shared_dir(rows.sparkSession)
    received = received or {}
    leaves = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf_digest(*map(F.col, columns)).alias("digest"),
                         leaf_digest(*[F.col(received.get(c, c)) for c in columns]).alias("received"))
    proofs, tops = _trees(stored(numbered(leaves, ["group"], ["id", "digest"]), "leaves"))
    above, _ = _trees(stored(numbered(tops.select(F.lit(0).alias("group"), F.col("group").alias("id"), F.col("top").alias("digest")),
                                      ["group"], ["id"]), "subroots"))
    above = above.select(F.col("id").alias("group"), F.col("top").alias("root"), F.col("proof").alias("upper"))
    return join_null_safe(proofs, above, ["group"]).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("proof", "upper").alias("proof"), F.col("received").alias("received_leaf"))
