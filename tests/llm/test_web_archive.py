"""Archives: exact round trip and revisits."""

import glob
import hashlib
import random

from questlake.llm.web_archive import read_archives, read_records, write_archives


def test_round_trip(spark, tmp_path):
    rng = random.Random(11)
    bodies = ["<p>" + "".join(rng.choice("abc äß<>\r\n") for _ in range(n)) for n in (0, 5, 90, 97, 300, 4000, 400_000)]
    rows = [(i, f"http://a.example/{i}", rng.choice(bodies)) for i in range(400)]  # pages made up for the test
    rows += [(400, None, None), (401, "http://b\r\nX: y", ""), (None, "c", bodies[5]), (3, "again", bodies[6]), (None, "d", "z" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    write_archives(pages, str(tmp_path / "out"), "2024-01-31T00:00:00Z")
    want = []
    for page, url, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if h == html and p is not None] if len(data) >= 100 else []
        revisit = bool(same) and min(same) != page
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                     min(same) if revisit else None, None if revisit else data.decode()))
    got = read_archives(spark, str(tmp_path / "out")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {w[3] for w in want} == {"revisit", "response"}
    files = [open(f, "rb").read() for f in glob.glob(str(tmp_path / "out/part-*"))]
    assert sum(1 for f in files for r in read_records(f) if r.startswith(b"WARC/1.1\r\n")) == len(rows)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "out"), "2024-01-31T00:00:00Z")
    assert read_archives(spark, str(tmp_path / "out")).count() == 0
