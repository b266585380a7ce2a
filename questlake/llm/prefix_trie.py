"""A trie of conversations: what they share from their start, and what sharing saves.

Two conversations share a node for every number of first turns in which they agree.  The
trie is built by cutting it at half its depth, as van Emde Boas trees are: below the cut,
each distinct prefix has a trie of its own, and all these tries and the one above are built
at the same time, cut in the same way.  As every part has a power of two as its depth, this
takes one pass for each power:

* From single turns to the whole depth, a prefix is named by the name of its first half, up
  to the cut, and its name within the trie below.
* From single turns to the whole depth again, what the tries below a cut sum up to is grafted
  onto the nodes above it.

A pass moves only conversations longer than its parts, and joins on conversation and part, so
neither long nor frequent conversations are gathered in one task.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlake.llm.numbering import numbered
from questlake.session import shared_dir
from questlake.sources.parquet import stored

#: Ids of ended conversations are joined into texts of at most this many before they are hashed.
IDS_IN_A_TEXT = 4096


def _by_halves(rows: DataFrame, value: str, upward: bool, joined: Callable[[Column, Column], Column]) -> DataFrame:
    """Combine ``value`` along each conversation (conv, depth from 0 to last, ...), half by half.

    Downward, every row of a lower half is joined with the last one above the cut; upward,
    every row of an upper half with the first one below it.
    """
    done, size = [], 1
    longest = rows.agg(F.max("last")).first()[0] or 0
    while size <= longest:
        done.append(rows.where(F.col("last") < size))
        rows = rows.where(F.col("last") >= size).withColumns(
            {"part": F.floor(F.col("depth") / (2 * size)), "place": F.col("depth") % (2 * size)})
        at_cut = rows.where(F.col("place") == (size if upward else size - 1)).select("conv", "part", F.col(value).alias("other"))
        takes = F.col("other").isNotNull() & ((F.col("place") < size) if upward else (F.col("place") >= size))
        rows = stored(rows.join(at_cut, ["conv", "part"], "left")
                      .withColumn(value, F.when(takes, joined(F.col("other"), F.col(value))).otherwise(F.col(value)))
                      .drop("part", "place", "other"), "halves")
        size *= 2
    return functools.reduce(DataFrame.unionByName, done, rows)


def _ends(named: DataFrame) -> DataFrame:
    """(depth, name, ends_sha256): the hash of the ids of the conversations that end at a node, ascending.

    The ids are joined into texts of bounded length first; a task then reads the texts of a node
    in order and holds one at a time.
    """
    texts = (named.where("depth = last").groupBy("depth", "name", F.floor(F.col("conv") / IDS_IN_A_TEXT).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
             .repartition("depth", "name").sortWithinPartitions("depth", "name", "part"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            found = []
            for own in zip(*(batch.column(c).to_pylist() for c in ("depth", "name", "ids"))):
                if own[:2] == node:
                    running.update(b",")
                else:
                    if node:
                        found.append((*node, running.hexdigest()))
                    node, running = own[:2], hashlib.sha256()
                running.update(own[2].encode())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found) if found else ([], [], []), (pa.int64(), pa.binary(), pa.string()))], names)
        if node:
            yield pa.record_batch([pa.array([x]) for x in (*node, running.hexdigest())], names)

    names = ["depth", "name", "ends_sha256"]
    return texts.mapInArrow(digest, "depth long, name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per node, that is per distinct sequence of first turns (role and text).

    ``conv_id``: the smallest conversation that starts so; ``depth``: number of turns, 0 for the
    root; ``parent_conv_id``: the parent's ``conv_id``; ``n_convs``: conversations that start so;
    ``n_children``; ``n_leaves``: childless nodes in the subtree, the node included;
    ``saved_tokens``: characters that needn't be processed again in the subtree, each node's last
    text counting once for every conversation beyond the first; ``ends_sha256``: SHA-256 of the
    ids of the conversations that end here, ascending and joined by commas.

    Turns go by number, null first; those of equal number in the order of their contents'
    hashes.  A null role or text counts as empty.  Rows without a conversation take no part.
    ``conversations`` may list (``conv_col``) conversations without turns; they end at the root.
    Without any conversation there is no node.
    """
    shared_dir(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    contents = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    steps = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), contents.alias("name"), F.length(text).alias("chars"))
    steps = numbered(steps, ["conv"], ["turn", "name"])
    every = steps.select("conv")
    if conversations is not None:
        every = every.union(conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long")))
    # Each conversation also has a row for the root.
    lengths = steps.groupBy("conv").agg(F.max("total").alias("last"))
    roots = every.distinct().join(lengths, "conv", "left").select(
        "conv", F.lit(0).cast("long").alias("depth"), F.coalesce("last", F.lit(0)).cast("long").alias("last"),
        F.lit(b"").alias("name"), F.lit(0).alias("chars"))
    rows = stored(steps.select("conv", (F.col("nth") + 1).alias("depth"), F.col("total").alias("last"), "name", "chars").union(roots), "turns")
    named = _by_halves(rows, "name", False, lambda first, own: F.unhex(F.sha2(F.concat(first, own), 256)))

    # A node belongs to its smallest conversation, which then owns all deeper nodes on its way too.
    nodes = stored(named.groupBy("depth", "name").agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("last").alias("deepest"),
                                                      ((F.count("*") - 1) * F.max("chars")).alias("saved")), "nodes")
    owned = nodes.groupBy("conv").agg(F.min("depth").alias("top"), F.max((F.col("deepest") == F.col("depth")).cast("long")).alias("leaves"))
    worth = named.join(nodes.select("conv", "depth", "saved"), ["conv", "depth"], "left").select(
        "conv", "depth", "last", "name", F.coalesce("saved", F.lit(0)).alias("saved"))
    summed = _by_halves(stored(worth, "worth"), "saved", True, lambda below, own: below + own).join(owned, "conv", "left")
    child = (F.col("top") <= F.col("depth") + 1) & (F.col("depth") < F.col("last"))
    totals = summed.groupBy("depth", "name").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.count(F.when(child, 1)).alias("n_children"),
        F.coalesce(F.sum("leaves"), F.lit(0)).alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    # Only the first node that a conversation owns has a parent of another one.
    parents = (summed.where("depth = top - 1").select(F.col("conv").alias("child"), "depth", "name")
               .join(nodes.select("depth", "name", "conv"), ["depth", "name"])
               .select(F.col("child").alias("conv"), (F.col("depth") + 1).alias("depth"), F.col("conv").alias("parent")))
    return (totals.join(parents, ["conv", "depth"], "left").join(_ends(named), ["depth", "name"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.coalesce("parent", "conv")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
