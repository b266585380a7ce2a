"""Layer tables: safe overwrites, schema guard, reads by name, compaction, SQL catalog."""

import pytest
from pyspark.sql import functions as F

from questlake.session import run_folder
from questlake.sources import fs
from questlake.sources.tables import SchemaChangeError, TableStore, UnknownVersionError


@pytest.fixture()
def store(spark):
    folder = run_folder(spark, "test-tables")
    return TableStore(spark, folder, namespace="t" + folder.rsplit("-", 1)[-1] + "_")


def test_overwrite_and_read_back(spark, store):
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    store.overwrite("bronze", "Numbers", df)
    assert sorted(r.id for r in store.read("bronze", "NUMBERS").collect()) == list(range(10))
    store.overwrite("bronze", "numbers", spark.range(3).withColumn("v", F.col("id")))
    assert store.read("bronze", "numbers").count() == 3


def test_failed_write_keeps_previous_contents(spark, store):
    store.overwrite("silver", "t", spark.range(5).withColumn("v", F.col("id")))
    failing = spark.range(5).withColumn(
        "v", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        store.overwrite("silver", "t", failing)
    assert sorted(r.v for r in store.read("silver", "t").collect()) == [0, 1, 2, 3, 4]


def test_column_change_is_rejected(spark, store):
    store.overwrite("gold", "t", spark.range(2).withColumn("v", F.col("id")))
    with pytest.raises(SchemaChangeError):
        store.overwrite("gold", "t", spark.range(2).withColumn("v", F.col("id").cast("string")))
    with pytest.raises(SchemaChangeError):
        store.overwrite("gold", "t", spark.range(2))
    assert store.read("gold", "t").count() == 2


def test_reading_unknown_table_fails(spark, store):
    with pytest.raises(Exception):
        store.read("bronze", "never_written").count()


def test_compaction_keeps_rows(spark, store):
    df = spark.range(1000).withColumn("k", F.col("id") % 37).repartition(37, "k")
    store.overwrite("bronze", "many", df)
    out = store.compact("bronze", "many")
    assert sorted(r.id for r in out.collect()) == list(range(1000))
    assert len(out.inputFiles()) == 1


def test_table_counts(spark, store):
    store.overwrite("bronze", "a", spark.range(4))
    store.overwrite("gold", "b", spark.range(1))
    got = {(r.database, r.table_name): r.row_count for r in store.table_counts().collect()}
    assert got == {("bronze", "a"): 4, ("gold", "b"): 1}


def test_tables_outlive_the_catalog(spark, store):
    rows = spark.range(6).withColumn("day", F.col("id") % 2)
    store.overwrite("silver", "kept", rows, part_by="day")
    store.overwrite("silver", "kept", rows.filter("id < 4"), part_by="day")
    spark.sql(f"DROP TABLE {store.qualified('silver', 'kept')}")  # as after a restart without a stored catalog
    again = TableStore(spark, store.root, namespace=store.namespace)
    assert again.exists("silver", "kept") and not again.exists("silver", "other")
    assert sorted(r.id for r in again.read("silver", "kept").collect()) == [0, 1, 2, 3]
    with pytest.raises(SchemaChangeError):
        again.overwrite("silver", "kept", spark.range(2))
    again.register("silver", "kept")
    assert spark.sql(f"SELECT sum(id) FROM {store.qualified('silver', 'kept')}").first()[0] == 6


def test_a_stopped_switch_leaves_the_old_table(spark, store, monkeypatch):
    store.overwrite("bronze", "t", spark.range(3))
    monkeypatch.setattr(fs, "write_new_text", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.overwrite("bronze", "t", spark.range(9))
    monkeypatch.undo()
    assert store.read("bronze", "t").count() == 3 and len(store.versions("bronze", "t")) == 1
    # What a stop in the middle of writing the log leaves behind doesn't count.
    spark.range(1).write.parquet(f"{store.root}/bronze/t/_versions/_unfinished")
    assert store.overwrite("bronze", "t", spark.range(9)).count() == 9


def test_versions_stay_readable_and_can_be_restored(spark, store):
    for n in (1, 2, 3):
        store.overwrite("bronze", "t", spark.range(n))
    assert store.restore("bronze", "t", 2).count() == 2
    store.compact("bronze", "t")
    again = TableStore(spark, store.root, namespace=store.namespace)
    assert [again.read("bronze", "t", v.number).count() for v in again.versions("bronze", "t")] == [1, 2, 3, 2, 2]
    times = [v.written_at for v in again.versions("bronze", "t")]
    assert times == sorted(times)
    for unknown in (lambda: again.read("bronze", "t", 6), lambda: again.restore("bronze", "t", 0), lambda: again.read("bronze", "u")):
        with pytest.raises(UnknownVersionError):
            unknown()


def test_only_replaced_parts_are_rewritten(spark, store):
    rows = spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 4)], "id long, day long")
    store.overwrite("silver", "t", rows, part_by="day")
    before = store.current("silver", "t").parts
    out = store.overwrite("silver", "t", spark.createDataFrame([(5, 2)], rows.schema), part_by="day", replaced=[2, None])
    assert sorted(map(tuple, out.collect())) == [(1, 1), (4, 4), (5, 2)]
    after = store.current("silver", "t").parts
    assert after.keys() == {"1", "2", "4"} and {p for p in after if after[p] == before[p]} == {"1", "4"}
    assert store.read("silver", "t", parts=["4"]).first().id == 4
    assert spark.sql(f"SELECT sum(id) FROM {store.qualified('silver', 't')}").first()[0] == 10


def test_tables_published_together_switch_together(spark, store, monkeypatch):
    tables = ("a", "b")
    store.publish(*[store.write("gold", t, spark.range(1)) for t in tables])
    written = [store.write("gold", t, spark.range(2)) for t in tables]
    plain = fs.write_new_text
    monkeypatch.setattr(fs, "write_new_text", lambda s, path, text: plain(s, path, text) if "/b/" not in path else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.publish(*written)
    monkeypatch.undo()
    assert [store.read("gold", t).count() for t in tables] == [1, 1]
    store.publish(*written)
    assert [store.read("gold", t).count() for t in tables] == [2, 2]


def test_replacing_for_good_leaves_no_earlier_version(spark, store):
    store.overwrite("bronze", "t", spark.range(5))
    other = TableStore(spark, store.root, namespace=store.namespace)
    other.overwrite("bronze", "t", spark.range(6))
    left = other.replace_for_good("bronze", "t", spark.range(2))
    assert [p.rsplit("/", 1)[0] for p in left] == [f"{store.root}/bronze/t"]  # written by the other store
    assert store.give_up_unused("bronze", "t") == []
    assert [v.number for v in store.versions("bronze", "t")] == [3] and store.read("bronze", "t").count() == 2
    with pytest.raises(UnknownVersionError):
        store.read("bronze", "t", 1)
