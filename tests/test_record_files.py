"""Reading landing folders record by record, on files made up for the tests."""

import json

import pytest

from questlake.plans import layers
from questlake.session import run_folder
from questlake.sources.tables import TableStore

BODIES = {  # odd bodies made up for the test
    "array": '[\n  {"GameID": "g1", "Genre": "a } b { \\" c"},\r\n\t{"GameID": "g\\\\", "New": {"x": {}, "y": "}"}}\n]\n',
    "object": ' {"GameID": "lone"}', "object-then-line": '{"GameID": "lone", "Rating": null}\n', "empty-array": " [ ] ", "blank": " \n",
    "truncated": '[{"GameID": "g3"}, {"GameID": "g4"', "unclosed": '[{"GameID": "g5"}', "no-comma": '[{"GameID": "g6"} {"GameID": "g7"}]',
    "two-values": '{"GameID": "g8"}\n{"GameID": "g9"}', "mixed": '[{"GameID": "g10"}, 7, null]', "number": "42", "invalid-record": '[{"GameID": "g11",}]',
    "comma-first": '[,{"GameID": "g12"}]', "after": '[{"GameID": "g13"}] x', "ends-in-string": '[{"GameID": "}', "plus+and space é": '[{"GameID": "ü"}]',
    "comma-last": '[{"GameID": "g14"},]', "brackets[1]": '[{"GameID": "g15"}, 1]'}


def _write(spark, root, bodies, folder="Games/2024-04-01"):
    """Put each body into a file of its own."""
    jvm = spark.sparkContext._jvm
    for name, body in bodies.items():
        path = jvm.org.apache.hadoop.fs.Path(f"{root}/{folder}", f"{name}.json")
        out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(body.encode()))
        out.close()


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landing_folder_feeds_bronze_and_a_missing_dataset_changes_nothing(spark):
    root = run_folder(spark, "test-landing")
    store = TableStore(spark, f"{root}-lake", namespace="t" + root.rsplit("-", 1)[-1] + "_")
    _write(spark, root, {"a": BODIES["array"]})
    _write(spark, root, {"left-out": BODIES["array"]}, "Games")
    with pytest.raises(FileNotFoundError):
        layers.load_landing_folder(store, root)
    assert not store.exists("bronze", "games_info")
    _write(spark, root, {"s": json.dumps([{"PlayerID": "p", "level": 3, "Platform": "PC"}])}, "Players/x")
    assert layers.load_landing_folder(store, root).count() == 2 and store.read("bronze", "players_activity").first().PlayerID == "p"
