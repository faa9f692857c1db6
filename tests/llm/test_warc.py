import gzip
import hashlib
import os
from urllib.parse import urlparse

import rows
from rivulet.llm import warc
from rivulet.session import scratch_uri

LONG = "<p>é " + rows.prose(300, 1)
#: Made-up pages: equal long and short payloads, no payload, odd urls.
PAGES = [(5, "http://a/1", LONG), (9, "http://a/2", LONG), (2, None, LONG), (3, "http://a/\r\nX: y", "short"), (4, "u", "short"),
         (7, "", None), (1, "http://b", ""), (8, "http://b", LONG + "."), *((100 + i, "u", rows.prose(200, i)) for i in range(40))]


def write(spark, pages, **limits):
    table = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id bigint, url string, html string, shard string, payload int")
    root = scratch_uri(spark, "archive-test")
    return warc.write_archive(table.repartition(5), root, **limits), root


def test_pages_come_back(spark):
    manifest, root = write(spark, PAGES, pages_per_shard=10, file_bytes=5000)
    got = {r["page_id"]: r for r in warc.read_archive(manifest, root).collect()}
    assert len(got) == manifest.groupBy().sum("n_records").first()[0] == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), got[page_id]
        refers_to = 9 if page_id in (2, 5) else None
        assert (row["record_type"], row["refers_to"]) == ("revisit" if refers_to else "response", refers_to)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row["payload"] == (None if refers_to else payload)


def test_same_pages_give_the_same_files(spark):
    files = []
    for pages in (PAGES, PAGES[::-1]):
        manifest, root = write(spark, pages, pages_per_shard=10, file_bytes=5000)
        names = sorted(r["file"] for r in manifest.collect())
        folder = urlparse(root).path
        assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == names and len(names) > 4
        files.append({n: open(f"{folder}/{n}", "rb").read() for n in names})
    assert files[0] == files[1]
    first = gzip.decompress(next(iter(files[0].values())))
    assert first.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and b"\r\nX: y" not in first


def test_repeated_rows_and_empty_tables(spark):
    manifest, root = write(spark, [PAGES[0], PAGES[0], PAGES[1], PAGES[1], (None, "u", LONG)])
    got = [(r["page_id"], r["record_type"]) for r in warc.read_archive(manifest, root).collect()]
    assert sorted(got, key=str) == sorted([(5, "revisit")] * 2 + [(9, "response")] * 2 + [(None, "response")], key=str)
    manifest, root = write(spark, [])
    assert warc.read_archive(manifest, root).count() == 0


def test_pages_that_share_an_id_keep_their_own_payloads(spark):
    other = "<p>" + rows.prose(300, 2)
    manifest, root = write(spark, [(5, "u", LONG), (5, "u", other), (9, "u", LONG), (5, "u", LONG + other), (10, "u", LONG + other)])
    got = [(r["page_id"], r["refers_to"], r["payload"]) for r in warc.read_archive(manifest, root).collect()]
    assert sorted(got, key=str) == sorted([(5, 9, None), (5, 10, None), (5, None, other.encode()), (9, None, LONG.encode()),
                                           (10, None, (LONG + other).encode())], key=str)
