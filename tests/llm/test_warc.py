"""Archives read back exactly, and lookups find what a scan finds.  Pages are made up."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from clickpath.llm import warc

PAGES = [(1, "http://a.example.org/x?q=1", "<p>one</p>"), (2, "https://b.example.org/", "<p>same</p>"), (3, None, "<p>same</p>"),
         (4, "http://a.example.org/x?q=1", None), (5, "http://[broken", ""), (6, "http://c.example.org/ü \r\n\r\n", "é\r\n\r\nWARC/1.1"),
         (7, "http://long.example.org/", "x" * 300_000)]


def archive(spark, path, pages, **kw):
    root = f"file://{path}"
    warc.write_archive(spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, _x string"), root, **kw)
    return root


def test_round_trip(spark, tmp_path):
    root = archive(spark, tmp_path, PAGES)
    rows = {r.page_id: r for r in warc.read_archive(spark, root).collect()}
    assert set(rows) == set(range(1, 8))
    for i, _, html in PAGES:
        payload = (html or "").encode()
        first = max(p[0] for p in PAGES if (p[2] or "") == (html or ""))
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i].payload_bytes == len(payload)
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == first else ("revisit", first))
        assert rows[i].payload == (payload if i == first else None)
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in tmp_path.glob("records/*.gz"))
    assert whole.count(b"WARC-Type: ") == len(PAGES)


def test_small_payloads_may_all_be_responses(spark, tmp_path):
    root = archive(spark, tmp_path, PAGES, revisit_from=100)
    assert {r.record_type for r in warc.read_archive(spark, root).collect()} == {"response"}


def test_lookup_over_many_blocks(spark, tmp_path, monkeypatch):
    pages = [(i, f"http://h{i % 40}.example.org/{i % 100}", str(i)) for i in range(2000)]
    monkeypatch.setattr(warc, "LINES_PER_BLOCK", 7)
    root = archive(spark, tmp_path, pages)
    asked = ["https://h3.example.org/3", "http://h0.example.org/0", "http://h39.example.org/99", "http://nowhere.example.org/", None]
    got = warc.find(spark.createDataFrame([(u,) for u in asked * 2], "url string"), root).select("page_id").collect()
    keys = {warc.url_key(u) for u in asked}
    assert sorted(r.page_id for r in got) == [i for i, u, _ in pages if warc.url_key(u) in keys]


def test_tasks_follow_the_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BYTES_PER_TASK", 1000)
    root = archive(spark, tmp_path, [(i, f"http://h{i}.example.org/", f"{i} " * 9) for i in range(300)])
    rows = warc.read_archive(spark, root)
    used = rows.withColumn("task", F.spark_partition_id()).select("task").distinct().count()
    assert rows.count() == 300 and used > 10


def test_empty_archive(spark, tmp_path):
    root = archive(spark, tmp_path, [])
    assert warc.read_archive(spark, root).count() == 0
    assert warc.find(spark.createDataFrame([("http://a/",)], "url string"), root).count() == 0


def test_keys_sort_sites_together():
    assert warc.url_key("http://WWW.Example.org:8080/A?b") == "org,example,www:8080)/A?b"
    assert warc.url_key(None) == "" and warc.url_key("http://[broken") == "http://[broken"
