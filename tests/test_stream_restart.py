"""Hourly counts when the last batch is run again because its commit was lost."""

import os

from questlake.session import run_folder
from questlake.streaming import sessions as st


def test_replayed_batch_gives_the_same_counts(spark, sf001):
    folder = run_folder(spark, "test-restart")
    source = spark.read.parquet(f"{sf001}/players_activity.parquet").repartition(3)
    source.write.parquet(f"{folder}/drops")

    def run():
        st.write_hourly_game_starts(st.session_stream(spark, f"{folder}/drops"), f"{folder}/results", f"{folder}/state")
        return sorted(map(tuple, st.latest_version(spark, f"{folder}/results").collect()), key=repr)

    first = run()
    assert first == sorted(map(tuple, st.hourly_game_starts(source).collect()), key=repr)
    commits = f"{folder}/state/commits".removeprefix("file:")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert run() == first
