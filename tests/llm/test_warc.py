"""WARC archives: records, normalising of whole gzip streams, and reading by offset."""

import gzip
import hashlib
import random

import pytest

from duetto.llm import warc

GAP = b"\r\n\r\n"


def _record(block, kind="response", extra=b"", length=None):
    length = len(block) if length is None else length
    return b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: %d%s" % (kind.encode(), length, extra) + GAP + block + GAP


@pytest.fixture(scope="module")
def pages():
    """Made-up pages with repeated, empty, null, very long and line-ending payloads."""
    rng = random.Random(2)
    shared = ["x" * 999, "x" * 1000, "é" * 500, "\r\n\r\n" * 300, "long " * 200_000]
    odd = [None, "", "\r\n", "\r", "\n\r\n\r", "a\r\n\r\nWARC/1.1\r\n\r\n", "<html>\n\n</html>\r\n"]
    rows = [(i, f"http://example.org/{i} ä\n", rng.choice([*shared, *odd, f"page {i}" * 200]), "clash") for i in range(200)]
    return [*rows, rows[0], (500, None, shared[1], "clash"), (None, "http://example.org", shared[1], "clash")]


def _expected(pages):
    texts = [(page_id, (html or "").encode()) for page_id, _, html, _ in pages]
    latest = {}
    for page_id, html in texts:
        if page_id is not None and len(html) >= 1000:
            latest[html] = max(page_id, latest.get(html, page_id))
    want = []
    for page_id, html in texts:
        first = latest.get(html, page_id)
        revisit = [None, "response"] if first == page_id else [str(first), "revisit"]
        want.append((None if page_id is None else str(page_id), len(html), hashlib.sha1(html).hexdigest(), *revisit[::-1]))
    return want


def test_pages_come_back_from_normalised_archives(spark, pages, tmp_path):
    df = spark.createDataFrame(pages, "page_id long, url string, html string, record string").repartition(3)
    records = warc.archive_records(df)
    records.select("record").write.option("lineSep", warc.BLANK_LINE).option("compression", "gzip").text(str(tmp_path / "in"))
    index = warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rows = index.collect()
    assert all(r.complete for r in rows) and len({r.source for r in rows}) == 3 == len({r.file for r in rows})
    got = [tuple(r) for r in warc.archived_pages(index).collect()]
    assert sorted(map(str, got)) == sorted(map(str, _expected(pages)))
    payloads = {r.record_id: r.payload for r in warc.read_records(index.filter("record_id like '%:1%'")).collect()}
    html = {f"<urn:page:{p[0]}>": (p[2] or "").encode() for p in pages}
    assert payloads and all(bytes(p) == html[i] for i, p in payloads.items() if p is not None)


def test_every_member_is_a_gzip_file_of_its_own(spark, tmp_path):
    """Binary payloads, a cut record and stray bytes of other writers survive byte by byte."""
    rng = random.Random(4)
    records = [_record(rng.choice([rng.randbytes(50_000), b"", GAP * 3, b"\r\n", b"a\r\n\r"])) for _ in range(40)]
    cut = _record(b"only a part", length=5000)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)) + gzip.compress(records[0]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(gzip.compress(b"no record" + GAP + records[1] + cut[:-4]))
    rows = warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.source, r.offset)):
        with open(r.file, "rb") as file:
            file.seek(r.offset)
            found.setdefault(r.source[-9:], []).append((gzip.decompress(file.read(r.length)), r.record_type, r.complete))
    assert found["a.warc.gz"] == [(record, "response", True) for record in [*records, records[0]]]
    assert found["b.warc.gz"] == [(b"no record", None, False), (records[1], "response", True), (cut, "response", False)]


def test_no_pages(spark, tmp_path):
    records = warc.archive_records(spark.createDataFrame([], "page_id long, url string, html string"))
    assert records.collect() == []
    records.select("record").write.option("compression", "gzip").text(str(tmp_path / "in"))
    index = warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert warc.archived_pages(index).collect() == []
