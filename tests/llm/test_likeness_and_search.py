"""Fuzzy fingerprints, exact vector search and archive conversion against brute force."""

from __future__ import annotations

import gzip
from hashlib import sha256

import numpy as np
import pytest
from corpora import documents

from panelcast.llm import archives, fuzzy, packing
from panelcast.session import work_dir


def test_likeness_tells_edited_from_other_texts():
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 10**5, n)) for n in (40, 400, 4000)]
    for text in texts:
        cut = fuzzy.edited(text, texts[0][::-1] * 100)
        assert 0.4 < fuzzy.likeness(fuzzy.fingerprint(text), fuzzy.fingerprint(cut)) < 1
        assert fuzzy.likeness(fuzzy.fingerprint(text), fuzzy.fingerprint(text[::-1])) < 0.2
        assert fuzzy.likeness(fuzzy.fingerprint(text), fuzzy.fingerprint(text)) == 1
    assert fuzzy.fingerprint(None) == fuzzy.fingerprint("")


def test_repeated_passages_hide_no_change_behind_them():
    rng = np.random.default_rng(4)
    start, one, other = ("".join(map(chr, rng.integers(97, 123, n))) for n in (60, 30_000, 30_000))
    while not len(fuzzy._ends(start.encode(), 11)):
        start = "".join(map(chr, rng.integers(97, 123, 60)))
    texts = [start * 100 + rest for rest in (one, other)]
    assert fuzzy.likeness(*map(fuzzy.fingerprint, texts)) < 0.92


def test_every_document_meets_the_next(spark, odd_texts):
    texts = [*odd_texts, *(f"text number {i} " * i for i in range(50))]
    found = fuzzy.compare_neighbours(documents(spark, texts).repartition(7)).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    for r in found:
        own, following = texts[r["doc_id"]] or "", texts[r["doc_id"] - 1] or ""
        other = own[: len(own) - len(own) // 3] + following[: len(own) // 3]
        assert r["edited_sha256"] == sha256(other.encode()).hexdigest()
        assert (r["n_chars"], r["fingerprint"]) == (len(own), fuzzy.fingerprint(own))
        assert r["near_next"] == fuzzy.likeness(r["fingerprint"], fuzzy.fingerprint(following))
    assert fuzzy.compare_neighbours(documents(spark, [])).count() == 0
    assert fuzzy.compare_neighbours(documents(spark, ["only"])).first()["near_next"] == 1


def test_archives_of_both_versions(spark):
    """The pages are made up for the test; one payload holds what looks like a record header."""
    pages = [b"x" * 200, b"x" * 200, b"small", b"small", b"", "é\n\nWARC/1.0\r\n\r\n".encode() * 20, b"x" * 200]
    fields = ["URL IP-address Archive-date Content-type Archive-length"]
    fields += ["URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"]
    files = []
    for version in (1, 2):
        block = f"{version} 0 Test\n{fields[version - 1]}\n".encode()
        data = b"filedesc://a.arc 0.0.0.0 20240101000000 text/plain %d\n%s\n" % (len(block), block)
        for i, page in enumerate(pages[version - 1 :: 2]):
            body = b"HTTP/1.0 200 OK\r\nX-Source-Id: %d\r\n\r\n%s" % (2 * i + version - 1, page)
            more = b"" if version == 1 else b"200 - - 0 a.arc "
            data += b"http://a.b/c d%d 1.2.3.4 20240203040506 text/html %s%d\n%s\n" % (i, more, len(body), body)
        files.append(data)
    files[1] = gzip.compress(files[1])
    assert [len(list(archives.arc_records(f))) for f in files] == [4, 3]
    with pytest.raises(ValueError, match="ends after"):
        list(archives.arc_records(files[0][:-50]))

    table = spark.createDataFrame([(f"f{i}", bytearray(f)) for i, f in enumerate(files)], "path string, content binary")
    out = work_dir(spark, "warc")
    archives.convert_records(table, out)
    found = sorted(archives.read_warc(spark, out).collect(), key=lambda r: r["source_id"])
    assert [r["payload_digest"] for r in found] == [sha256(p).hexdigest() for p in pages]
    assert [r["payload_bytes"] for r in found] == [len(p) for p in pages]
    assert [r["refers_to_source"] for r in found] == [None, 0, None, None, None, None, 0]
    assert [r["record_type"] == "revisit" for r in found] == [r["refers_to_source"] is not None for r in found]


def test_repeated_pages_have_a_record_each(spark):
    """The same page, made up for the test, in three files, and a file without pages."""
    body = b"HTTP/1.0 200 OK\r\nX-Source-Id: 7\r\n\r\n" + b"x" * 200
    block = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    data = b"filedesc://a.arc 0.0.0.0 20240101000000 text/plain %d\n%s\n" % (len(block), block)
    page = b"http://a.b/ 1.2.3.4 20240203040506 text/html %d\n%s\n" % (len(body), body)
    files = [(f"f{i}", bytearray(data + page)) for i in range(3)] + [("none", bytearray(data))]
    table = spark.createDataFrame(files, "path string, content binary")
    out = work_dir(spark, "warc")
    archives.convert_records(table, out)
    found = archives.read_warc(spark, out).collect()
    assert sorted(r["record_type"] for r in found) == ["response", "revisit", "revisit"]


def test_large_ids_beside_missing_ones(spark):
    large = 2**53 + 1
    docs = spark.createDataFrame([(large, "one two"), (None, "three"), (large + 2, None)], "doc_id long, text string")
    assert {r["doc_id"] for r in fuzzy.compare_neighbours(docs.coalesce(1)).collect()} == {large, None, large + 2}
    tokens = spark.createDataFrame([(large, bytearray(8)), (None, bytearray(4))], "doc_id long, ids binary")
    assert {r["doc_id"] for r in packing.pack_documents(tokens.coalesce(1)).collect()} == {large, None}
