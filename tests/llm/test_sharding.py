"""Shards: equal bytes, gapless places, few moves when rebalancing."""

import random
import zlib
from collections import defaultdict

import pytest

from questlake.llm.sharding import SLOTS, SlotMap, place, slot_sizes, slotted


def test_places_and_sizes(spark):
    rng = random.Random(12)
    rows = [(i, "é" * rng.randrange(400)) for i in range(3000)] + [(7, f"t{i}") for i in range(500)] + [(None, None), (7, "t1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    known = slotted(docs)
    size, count = slot_sizes(known)
    out = place(known, SlotMap.build(size, 8), count).collect()
    assert sorted(map(repr, ((r.doc_id, r.size, r.text_crc32) for r in out))) == sorted(
        map(repr, ((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)))
    places, total = defaultdict(list), defaultdict(int)
    for r in out:
        places[r.shard].append(r.slot)
        total[r.shard] += r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert set(total) == set(range(8)) and max(total.values()) < 1.01 * min(total.values())


def test_rebalancing_moves_few_slots_and_keeps_versions(spark, tmp_path):
    rng = random.Random(13)
    size = [rng.randrange(900, 1100) for _ in range(SLOTS)]
    first = SlotMap.build(size, 40)
    second = first.rebalanced(size, 41)
    moved = sum(a != b for a, b in zip(first.shard_of, second.shard_of))
    assert SLOTS // 41 - 5 < moved < SLOTS // 41 + 3 * 41
    loads = [sum(n for n, s in zip(size, second.shard_of) if s == shard) for shard in range(41)]
    assert max(loads) < 1.02 * min(loads)
    assert set(second.rebalanced(size, 3).shard_of) == {0, 1, 2}
    first.save(spark, str(tmp_path / "maps"))
    second.save(spark, str(tmp_path / "maps"))
    assert SlotMap.load(spark, str(tmp_path / "maps")) == second
    assert SlotMap.load(spark, str(tmp_path / "maps"), 1) == first
    with pytest.raises(Exception, match="(?i)exists"):
        first.save(spark, str(tmp_path / "maps"))


def test_empty_table(spark):
    known = slotted(spark.createDataFrame([], "doc_id long, text string"))
    size, count = slot_sizes(known)
    assert place(known, SlotMap.build(size, 4), count).count() == 0
