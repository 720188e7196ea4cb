"""Web archives: whole-stream gzip files rewritten record by record with an offset index.

A crawl that is compressed as one gzip stream can only be read from its start. The normaliser
inflates each such file once and writes every record as a gzip member of its own, with a
sidecar index of offsets beside the archive, so any record can be read alone. On the way,
records whose payload an earlier page has become ``revisit`` records that refer to it.

Which records those are is decided from digests that the crawl files' writer returns, so no
page is shuffled. Files are written by tasks under names of their own in a folder that all
executors share.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.llm.shared_files import new_name, resolve, spread, store_folder
from shelfledger.sources.storage import run_store

#: Bytes of payload after which a new crawl file begins.
FILE_BYTES = 16 << 20
#: Shorter payloads are always stored: a revisit record would be no smaller.
MIN_REVISIT_BYTES = 100
CRAWL_DATE = "2025-01-01T00:00:00Z"


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def response_record(page_id: int | None, url: str | None, payload: bytes, digest: str) -> bytes:
    """A response record; characters that would end a header line are percent-encoded."""
    target = re.sub(r"[\x00-\x20\x7f-\xa0]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "about:blank")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _record({"WARC-Type": "response", "WARC-Record-ID": _page_urn(page_id), "WARC-Date": CRAWL_DATE,
                    "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}",
                    "Content-Type": "application/http;msgtype=response"}, http.encode() + payload)


def read_record(stream) -> tuple[dict[str, str], bytes] | None:
    """The next record's headers and block, or None at the end."""
    if not stream.readline():
        return None
    headers = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    block = stream.read(int(headers["Content-Length"]))
    stream.read(4)
    return headers, block


def write_crawl_files(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes pages (page_id, url, html) as response records, each file one gzip stream.

    Returns a row per record: file, place in it, page_id, payload digest and size. A null html
    is an empty payload.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = out = packer = None
        place = written = 0
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(column.to_pylist() for column in batch.columns)):
                payload = (html or "").encode()
                if out is None:
                    name, place, written = new_name(folder, ".warc.gz"), 0, 0
                    fs, path = resolve(name)
                    out, packer = fs.open_output_stream(path, compression=None), zlib.compressobj(1, wbits=31)
                digest = hashlib.sha256(payload).hexdigest()
                out.write(packer.compress(response_record(page_id, url, payload, digest)))
                rows.append({"file": name, "place": place, "page_id": page_id, "digest": digest, "n_bytes": len(payload)})
                place += 1
                written += len(payload)
                if written >= file_bytes:
                    out.write(packer.flush())
                    out.close()
                    out = None
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("file", pa.string()), ("place", pa.int64()), ("page_id", pa.int64()), ("digest", pa.string()),
                ("n_bytes", pa.int64())]))
        if out is not None:
            out.write(packer.flush())
            out.close()

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        write, "file string, place long, page_id long, digest string, n_bytes long")


def find_revisits(records: DataFrame) -> DataFrame:
    """Per file, the places of records that repeat another page's payload and that page's id.

    Of equal payloads the page with the smallest id keeps its response; rows that share this
    id all do, and so do rows without an id where no page has one.
    """
    long = records.where(F.col("n_bytes") >= MIN_REVISIT_BYTES)
    firsts = (long.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
              .where("n > 1 and first_page is not null").drop("n"))
    repeats = long.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("first_page")))
    return repeats.groupBy("file").agg(F.map_from_entries(F.collect_list(F.struct("place", "first_page"))).alias("revisits"))


def normalise_files(files: DataFrame, folder: str) -> DataFrame:
    """Rewrites gzip archives (file, revisits) so that each record is a member of its own.

    Each file is inflated once as a stream, whether it holds one gzip member or many. Returns
    the new ``archive`` and its ``sidecar``, one JSON line for each record with offset, length
    and record id.
    """
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for file, revisits in zip(*(column.to_pylist() for column in batch.columns)):
                revisits = dict(revisits or ())
                archive = new_name(folder, ".warc.gz")
                fs, path = resolve(file)
                target, target_path = resolve(archive)
                index, at, place = [], 0, 0
                with fs.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream, \
                        target.open_output_stream(target_path, compression=None) as out:
                    while (record := read_record(stream)):
                        headers, block = record
                        headers.pop("Content-Length")
                        if place in revisits:
                            headers |= {"WARC-Type": "revisit", "WARC-Refers-To": _page_urn(revisits[place]),
                                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                            block = block[:block.index(b"\r\n\r\n") + 4]
                        member = gzip.compress(_record(headers, block), 4, mtime=0)
                        out.write(member)
                        index.append({"offset": at, "length": len(member), "id": headers["WARC-Record-ID"]})
                        at += len(member)
                        place += 1
                with target.open_output_stream(f"{target_path}.index", compression=None) as out:
                    out.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
                made.append({"archive": archive, "sidecar": f"{archive}.index"})
            yield pa.RecordBatch.from_pylist(made, pa.schema([("archive", pa.string()), ("sidecar", pa.string())]))

    return spread(files.select("file", "revisits")).mapInArrow(normalise, "archive string, sidecar string")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record, each read at the offset that the sidecar index gives.

    Digest and size of a response are taken from its payload, those of a revisit from the
    headers it keeps.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for archive, sidecar in zip(*(column.to_pylist() for column in batch.columns)):
                fs, path = resolve(archive)
                with fs.open_input_stream(resolve(sidecar)[1], compression=None) as f:
                    index = [json.loads(line) for line in f.read().splitlines()]
                rows = []
                with fs.open_input_file(path) as f:
                    for entry in index:
                        f.seek(entry["offset"])
                        text = gzip.decompress(f.read(entry["length"]))
                        head, _, rest = text.partition(b"\r\n\r\n")
                        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                        http, _, payload = rest[:-4].partition(b"\r\n\r\n")
                        row = {"page_id": _page_id(headers["WARC-Record-ID"]), "record_type": headers["WARC-Type"]}
                        if row["record_type"] == "revisit":
                            row |= {"payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                                    "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                                    "refers_to": _page_id(headers["WARC-Refers-To"])}
                        else:
                            row |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
                        rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spread(archives.select("archive", "sidecar")).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Crawl files of ``pages``, normalised: archives and sidecars in the shared folder."""
    store = run_store(pages.sparkSession, "web_archives")
    records = store.keep("records", write_crawl_files(pages, store_folder(store, "crawl")))
    files = records.select("file").distinct().join(find_revisits(records), "file", "left")
    return store.keep("archives", normalise_files(files, store_folder(store, "normalised")))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back record by record."""
    return read_archives(archive_pages(spark.read.parquet(f"{folder}/pages.parquet")))
