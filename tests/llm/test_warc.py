import gzip
import hashlib

import pytest

from lullwatch.llm import warc

# Invented pages: NULL, empty, small, repeated, and one holding what looks like an archive.
PAGES = [None, "", "small", "small", "x" * 100, "x" * 100, "é" * 60, "é" * 60, "WARC/1.1\r\n\r\n" * 50, "y" * 300_000]


@pytest.mark.parametrize("range_bytes", [7, 150, 1 << 20])
def test_every_record_once_whatever_the_range(spark, tmp_path, range_bytes):
    payloads = {i: (page or "").encode() for i, page in enumerate(PAGES)}
    payloads[10] = gzip.compress(b"no record") * 3
    rows = [(i, f"http://site.example/{i}\r\n x", data) for i, data in payloads.items()]
    pages = spark.createDataFrame(rows, "id long, url string, payload binary").repartition(2)
    found = {r["id"]: r for r in warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/a"), range_bytes).collect()}
    assert found.keys() == payloads.keys()
    for i, data in payloads.items():
        first = min(k for k, other in payloads.items() if other == data) if len(data) >= 100 else i
        assert found[i]["type"] == ("response" if first == i else "revisit")
        assert found[i]["refers_to"] == (None if first == i else first)
        assert found[i]["payload"] == (data if first == i else None)
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"file://{tmp_path}/b")).count() == 0


def test_ranges_are_read_by_several_tasks_and_ids_may_be_missing(spark, tmp_path):
    # Invented pages: two without an id, and two that share one.
    rows = [(None, None, b"z" * 200), (None, None, b"q"), (3, None, b"z" * 200), (4, None, b"one"), (4, None, b"two")]
    rows += [(i, "http://site.example", bytes(str(i), "ascii") * 2000) for i in range(10, 60)]
    archives = warc.write_archives(spark.createDataFrame(rows, "id long, url string, payload binary"), f"file://{tmp_path}/a")
    read = warc.read_archives(archives, 300)
    assert read.rdd.glom().map(len).filter(bool).count() > 5
    found = read.collect()
    assert sorted((r["payload_bytes"], r["type"], r["refers_to"]) for r in found if r["id"] is None) \
        == [(1, "response", None), (200, "revisit", 3)]
    assert len(found) == len(rows) and sorted(r["payload"] for r in found if r["id"] == 4) == [b"one", b"two"]
