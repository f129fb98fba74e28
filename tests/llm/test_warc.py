import hashlib
import os
import zlib

from tidemark.llm import warc


def made_pages():
    same = "<p>same</p>" * 200
    html = [None, "", "short", "short", same, same, same, "é" * 500, "é" * 500, "x" * 999, "x" * 999, "long " * 50_000]
    return [(i * i * 1000 - 5, None if i == 3 else f"http://a.example/{i}\r\nX: 1", h) for i, h in enumerate(html)]


def test_round_trip_and_same_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 5000)
    monkeypatch.setattr(warc, "FILE_BYTES", 600)
    pages = spark.createDataFrame(made_pages(), "page_id long, url string, html string")
    files = {}
    for run in ("one", "two"):
        folder = str(tmp_path / run)
        manifest = warc.write_archives(pages if run == "one" else pages.repartition(5), folder).collect()
        files[run] = {m.file: open(os.path.join(folder, m.file), "rb").read() for m in manifest}
        assert all(hashlib.sha1(files[run][m.file]).hexdigest() == m.sha1 and len(files[run][m.file]) == m.bytes for m in manifest)
        assert not [f for f in os.listdir(folder) if f.startswith(".pages")]
    assert files["one"] == files["two"] and len(files["one"]) > 3
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "one")).collect()}
    last = {}
    for page_id, _, html in made_pages():
        last[html] = page_id
    assert len(got) == len(made_pages())
    for page_id, url, html in made_pages():
        payload, r = (html or "").encode(), got[page_id]
        target = last[html] if len(payload) >= 1000 and last[html] != page_id else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), target)
        assert r.record_type == ("revisit" if target is not None else "response")
        assert target is not None and r.payload is None or bytes(r.payload) == payload
        assert (r.url is None) == (url is None)


def test_each_record_is_a_gzip_member():
    member = warc.record(1, "http://a.example/", b"abc", None, "2025-01-01T00:00:00Z")
    unzip = zlib.decompressobj(31)
    assert unzip.decompress(member).endswith(b"\r\n\r\nabc\r\n\r\n") and unzip.eof


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []
