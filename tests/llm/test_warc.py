"""Web archives: exact round trips through whole-file and per-record gzip."""

import gzip
import hashlib

from panelworks.llm.warc import archived, normalised, offset_index, read_records, records

PAGES = [(3, "http://a", "x" * 200), (1, "http://b\r\n", "x" * 200), (2, None, "é" * 60), (5, "u", "short"), (4, "u", "short"), (6, "u", None),
         (7, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 40_000)]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "s") for p in PAGES], "page_id long, url string, html string, payload string").repartition(3)
    archives = archived(pages).cache()
    members = normalised(archives).cache()
    found = {r.page_id: r for r in read_records(members).collect()}
    for number, _, html in PAGES:
        data = (html or "").encode()
        assert (found[number].payload_bytes, found[number].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert found[number].payload is None if number == 3 else bytes(found[number].payload) == data
    assert {n: r.refers_to for n, r in found.items() if r.record_type == "revisit"} == {3: 1}
    for archive in {r.archive for r in archives.collect()}:
        whole = b"".join(bytes(r.content) for r in archives.where(f"archive = {archive}").orderBy("part").collect())
        own = members.where(f"archive = {archive}").orderBy("offset").collect()
        data = b"".join(bytes(r.content) for r in own)
        assert gzip.decompress(data) == gzip.decompress(whole)
        for place in offset_index(members).where(f"archive = {archive}").collect():
            assert gzip.decompress(data[place.offset : place.offset + place.length]).startswith(b"WARC/1.1\r\n")


def test_records_do_not_depend_on_how_the_bytes_are_cut():
    whole = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n" for body in (b"", b"\r\n\r\n" * 9, b"abc" * 500)]
    data = gzip.compress(b"".join(whole[:2])) + gzip.compress(whole[2])
    for size in (1, 7, 10_000):
        assert list(records(data[i : i + size] for i in range(0, len(data), size))) == whole


def test_no_pages(spark):
    assert read_records(normalised(archived(spark.createDataFrame([], "page_id long, url string, html string")))).count() == 0
