"""Web archives written and read back. All pages are made up for the test."""

import gzip
import hashlib
import random

from shelfledger.llm.shared_files import resolve
from shelfledger.llm.warc import archive_pages, normalise_files, read_archives, read_record, response_record

SCHEMA = "page_id long, url string, html string, digest string"


def made_up_pages():
    rnd = random.Random(4)
    payloads = ["<p>é</p>" * 30, "x" * 100, "x" * 99, "", "a\r\n\r\nb" * 50, "WARC/1.1\r\n" * 20]
    pages = [(i, rnd.choice([None, "http://a.example/é b", "http://b.example/\r\nWARC-Type: x"]),
              rnd.choice(payloads + [None, f"own {i} " * 40]), "clash") for i in range(200)]
    return pages + [(7, "u", "y" * 200, ""), (7, "u", "y" * 200, ""), (None, None, "y" * 200, ""), (None, "n", "z" * 200, "")]


def test_round_trip(spark):
    pages = made_up_pages()
    archives = archive_pages(spark.createDataFrame(pages, SCHEMA).repartition(3))
    got = sorted((tuple(r) for r in read_archives(archives).collect()), key=str)
    first = {}
    for page_id, _, html, _ in pages:
        if page_id is not None:
            first[html or ""] = min(first.get(html or "", page_id), page_id)
    expected = []
    for page_id, _, html, _ in pages:
        payload = (html or "").encode()
        refers = first.get(html or "") if len(payload) >= 100 and first.get(html or "", page_id) != page_id else None
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(),
                         "response" if refers is None else "revisit", refers))
    assert got == sorted(expected, key=str)


def test_file_of_several_members_and_single_reads(spark, scratch_dir):
    records = [response_record(i, "u", b"p" * i, "d") for i in range(5)]
    with open(f"{scratch_dir}/mixed.warc.gz", "wb") as f:
        f.write(gzip.compress(b"".join(records[:3])) + gzip.compress(b"".join(records[3:])))
    files = spark.createDataFrame([(f"{scratch_dir}/mixed.warc.gz", None)], "file string, revisits map<long,long>")
    made = normalise_files(files, scratch_dir).collect()[0]
    fs, path = resolve(made.archive)
    with fs.open_input_stream(path, compression=None) as f, gzip.GzipFile(fileobj=f) as stream:
        blocks = []
        while (record := read_record(stream)):
            blocks.append(record[1])
    assert [b.partition(b"\r\n\r\n")[2] for b in blocks] == [b"p" * i for i in range(5)]


def test_empty_table(spark):
    assert read_archives(archive_pages(spark.createDataFrame([], SCHEMA))).count() == 0
