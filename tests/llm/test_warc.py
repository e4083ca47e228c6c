import struct

import pytest
import zstandard

from txnrisk.llm import warc

PAGES = [(5, "http://a/", "<p>same</p>"), (3, "http://b/ \r\nx", "<p>same</p>"), (9, None, "<p>same</p>"), (1, "u", None), (2, "é", ""),
         (7, "u", "é" * 50000), (8, "u", "\r\n\r\n"), (8, "u", "\r\n\r\n"), (None, "u", "<p>same</p>"), (None, "u", "alone")]


def write(spark, folder, rows):
    spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").write.parquet(f"{folder}/pages.parquet")
    return str(folder)


def test_pages_survive_the_archives(spark, tmp_path, monkeypatch):
    pages = PAGES + [(i, f"http://x/{i}", f"<html><title>page {i}</title>{'text ' * (i % 50)}</html>" * 3) for i in range(100, 400)]
    got = warc.archived_pages(spark, write(spark, tmp_path, pages)).collect()
    first = {}
    for i, _, html in pages:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, _, html in pages:
        data, to = (html or "").encode(), first.get(html or "")
        again = to is not None and to != i
        want.append((i, len(data), warc.payload_digest(data), "revisit" if again else "response", to if again else None))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_archives_open_with_their_dictionary(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"<html><title>page {i}</title>{i * i}</html>" * 9) for i in range(300)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/w", least_bytes=10**6)
    files = [f.read_bytes() for f in (tmp_path / "w").glob("part-*")]
    assert files and all(struct.unpack_from("<I", f)[0] == warc.DICTIONARY_MAGIC for f in files)
    got = {r.page_id: r.payload.decode() for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert got == {r.page_id: r.html for r in pages.collect()}


def test_empty_table(spark, tmp_path):
    assert warc.archived_pages(spark, write(spark, tmp_path, [])).count() == 0


def test_faults_are_found():
    good = warc.record("1", "http://a/", b"payload", None, False)
    assert warc.parse_record(good)["payload"] == b"payload"
    for bad in (good[:-1], good.replace(b"payload", b"pay1oad"), b"HTTP" + good, good.replace(b"WARC-Date", b"X-Date"), good + b"x"):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(good)
    plain = zstandard.ZstdCompressor().compressobj().compress(b"") or b""
    dictionary = zstandard.ZstdCompressor().compress(b"payload and headers" * 9)
    packed = struct.pack("<II", warc.DICTIONARY_MAGIC, len(dictionary)) + dictionary
    assert list(warc.read_archive(packed + frame * 3 + plain + warc.NEWLINE_FRAME + b"\n")) == [good] * 3
    for bad in (frame[:-5], frame + b"junk", frame + b"longer junk", frame[:-1] + bytes([frame[-1] ^ 1]), warc.NEWLINE_FRAME):
        with pytest.raises(ValueError):
            list(warc.read_archive(bad))
