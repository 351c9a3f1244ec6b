"""Made-up ARC files of both versions, converted and read back."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tarmac.llm.web_archives import convert_archives, digest, read_arc, read_warc, with_originals

HEAD = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"


def arc(version, records, name="a.arc"):
    def record(url, date, kind, content):
        middle = b"200 - - 0 a.arc " if version == 2 else b""
        return b"%s 10.0.0.1 %s %s %s%d\n%s\n" % (url, date, kind, middle, len(content), content)
    about = b"%d 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n\n" % version
    return record(b"filedesc://" + name.encode(), b"20010203040506", b"text/plain", about) + b"".join(
        record(*r) for r in records)


@pytest.fixture
def archives(scratch):
    os.makedirs(f"{scratch}/arc")
    same = b"<p>same</p>\n\nWARC/1.1\r\nhttp://x 1.1.1.1 20010101000000 text/html 3\n"
    first = arc(1, [
        (b"http://a/1", b"20010203040506", b"text/html", HEAD + same),
        (b"http://a/with space", b"200102030405", b"text/html", HEAD),
        (b"dns:a", b"20010203040506", b"text/dns", b"a. 1 IN A 10.0.0.1\n"),
        (b"http://a/raw", b"20010203040509", b"image/gif", b"\x00\xff\r\n\r\n\n\xfe"),
    ])
    second = arc(2, [
        (b"http://b/1", b"20000203040506", b"text/html", HEAD + same),
        (b"http://b/2", b"20020203040506", b"text/html", b"HTTP/1.0 200 OK\n\n" + same),
        (b"http://b/3", b"20020203040506", b"text/html", HEAD + b"x" * 3_000_000),
    ])
    cut = arc(1, [(b"http://c/1", b"20010203040506", b"text/html", HEAD + b"whole"),
                  (b"http://c/2", b"20010203040506", b"text/html", HEAD + b"cut short")])[:-6]
    for name, data, zipped in (("a", first, True), ("b", second, True), ("c", b"\ndamaged line\n" + cut, True),
                               ("plain", arc(1, [(b"http://d/1", b"20010203040506", b"text/html", HEAD + b"plain")]), False)):
        with (gzip.open if zipped else open)(f"{scratch}/arc/{name}.arc" + ".gz" * zipped, "wb") as f:
            f.write(data)
    return scratch, same


def test_reads_both_versions(spark, archives):
    folder, same = archives
    rows = {r["url"]: r for r in read_arc(spark, f"{folder}/arc").collect() if r["record_type"] != "warcinfo"}
    assert set(rows) == {"http://a/1", "http://a/with space", "dns:a", "http://a/raw", "http://b/1", "http://b/2", "http://b/3",
                         "http://c/1", "http://c/2", "http://d/1"}
    assert bytes(rows["http://a/1"]["payload"]) == same and rows["http://a/1"]["version"] == 1
    assert rows["http://b/1"]["version"] == 2 and rows["http://b/1"]["captured"] == "2000-02-03T04:05:06Z"
    assert rows["http://a/with space"]["captured"] == "2001-02-03T04:05:00Z" and bytes(rows["http://a/with space"]["payload"]) == b""
    assert rows["dns:a"]["record_type"] == "resource" and bytes(rows["http://a/raw"]["payload"]) == b"\x00\xff\r\n\r\n\n\xfe"
    assert bytes(rows["http://c/2"]["payload"]) == b"cut "
    assert len(rows["http://b/3"]["payload"]) == 3_000_000


def test_round_trip(spark, archives):
    folder, same = archives
    convert_archives(spark, f"{folder}/arc", f"{folder}/warc")
    before = {r["record_id"]: r for r in read_arc(spark, f"{folder}/arc").collect()}
    after = {r["record_id"]: r for r in read_warc(spark, f"{folder}/warc").collect()}
    assert set(before) == set(after)
    for key, r in after.items():
        assert (r["captured"], r["url"], r["payload_digest"]) == tuple(before[key][c] for c in ("captured", "url", "payload_digest"))
        assert r["http_header"] == before[key]["http_header"]
        if r["record_type"] != "revisit":
            assert r["payload"] == before[key]["payload"] and digest(bytes(r["payload"])) == r["payload_digest"]
    by_url = {r["url"]: r for r in after.values() if r["url"]}
    # The earliest capture stays whole.
    assert by_url["http://b/1"]["record_type"] == "response"
    for url in ("http://a/1", "http://b/2"):
        assert by_url[url]["record_type"] == "revisit" and by_url[url]["refers_to"] == by_url["http://b/1"]["record_id"]
    resolved = with_originals(read_warc(spark, f"{folder}/warc")).filter("url = 'http://b/2'").first()
    assert resolved["payload_bytes"] == len(same) and bytes(resolved["original_header"]) == HEAD


def test_which_response_stays_is_a_choice(spark, archives):
    folder, _ = archives
    convert_archives(spark, f"{folder}/arc", f"{folder}/latest", first=[-F.regexp_replace("captured", "[^0-9]", "").cast("long")])
    kinds = {r["url"]: r["record_type"] for r in read_warc(spark, f"{folder}/latest", payloads=False).collect()}
    assert (kinds["http://b/2"], kinds["http://b/1"], kinds["http://a/1"]) == ("response", "revisit", "revisit")
