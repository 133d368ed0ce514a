"""WARC records inside ZIP packages: write them, and read single records without unpacking.

A package holds one member with the records, each compressed for itself, and one member with
their index.  Both are stored, not compressed, by ZIP, so a record is a byte range of the
package.  The reader finds the members from the package's central directory.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burrow.session import work_dir

#: Smaller payloads are always written in full.
MIN_REVISIT_BYTES = 1000
#: A package is closed once its records take so many bytes.
PACKAGE_BYTES = 256 << 20
#: Records are read in ranges of about so many bytes.
RANGE_BYTES = 8 << 20

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_DATE = "2000-01-01T00:00:00Z"  # pages carry no time of capture


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that names the response."""
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {_DATE}",
            f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {len(payload)}",
            "Content-Type: application/http; msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")[1:]
    headers = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines)}
    block = rest[:int(headers["content-length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


def _write_batches(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        rows = ((i, u, (h or "").encode(), d, r) for b in batches for i, u, h, d, r in zip(*(
            b.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to"))))
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.wacz"  # a repeated task writes packages of its own
            index, size = io.StringIO(), 0
            with store.open_output_stream(f"{root}/{name}") as out, \
                    zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and size < PACKAGE_BYTES:
                        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                        data = packer.compress(warc_record(*row)) + packer.flush()
                        member.write(data)
                        index.write(json.dumps({"offset": size, "length": len(data)}) + "\n")
                        size += len(data)
                        row = next(rows, None)
                with package.open(INDEX, "w", force_zip64=True) as member:
                    member.write(index.getvalue().encode())
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["package"])
    return run


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record: a table of package paths.

    Of equal payloads of at least 1000 bytes the one with the largest page_id is a response;
    the others are revisits of it.  A null page is an empty payload.  ``folder`` must be
    reachable from all executors.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", F.sha1(payload).alias("digest"),
                         F.octet_length(payload).alias("size")).checkpoint()
    first = (known.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
             .where("least <> refers_to").select("digest", "refers_to"))
    revisits = (known.join(first, "digest").where("page_id <> refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    rows = (pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
            .join(revisits, ["page_id", "digest"], "left")
            .select("page_id", "url", "html", "digest", "refers_to"))
    return rows.mapInArrow(_write_batches(folder), "package string").checkpoint()


def stored_members(file: pa.NativeFile, size: int) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP package lies: name to (offset, length)."""
    tail_at = max(size - (1 << 16) - 22 - 20, 0)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    entries, length, offset = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":  # ZIP64 has a record of its own
        file.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        entries, length, offset = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(offset)
    directory, at, members = file.read(length), 0, {}
    for _ in range(entries):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, each only where the 32-bit field is full
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            file.seek(header + 26)
            members[name] = header + 30 + sum(struct.unpack("<HH", file.read(4))), packed
        at += 46 + n_name + n_extra + n_comment
    return members


def _range_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the records of each package into ranges that begin and end with a record."""
    for batch in batches:
        for package in batch.column("package").to_pylist():
            store, path = _open_store(package)
            with store.open_input_file(path) as file:
                members = stored_members(file, file.size())
                begin, _ = members[RECORDS]
                file.seek(members[INDEX][0])
                index = file.read(members[INDEX][1]).decode().splitlines()
            starts: list[int] = []
            lengths: list[list[int]] = []
            for line in map(json.loads, index):
                if not starts or begin + line["offset"] - starts[-1] >= RANGE_BYTES:
                    starts.append(begin + line["offset"])
                    lengths.append([])
                lengths[-1].append(line["length"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([package] * len(starts), pa.string()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.list_(pa.int64()))], names=["package", "offset", "lengths"])


def _page(uri: str | None) -> int | None:
    return int(uri.removeprefix("<urn:page:").removesuffix(">")) if uri else None


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for package, offset, lengths in zip(*(c.to_pylist() for c in batch.columns)):
            store, path = _open_store(package)
            with store.open_input_file(path) as file:
                file.seek(offset)
                data = memoryview(file.read(sum(lengths)))
            rows, at = [], 0
            for length in lengths:
                headers, payload = parse_record(zlib.decompress(data[at:at + length], 31))
                at += length
                digest, size = headers["warc-payload-digest"].removeprefix("sha1:"), len(payload)
                if headers["warc-type"] == "revisit":
                    size = int(headers["warc-payload-length"])
                elif hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record {headers['warc-record-id']} in {package}")
                rows.append((_page(headers["warc-record-id"]), size, digest, headers["warc-type"],
                             _page(headers.get("warc-refers-to")), headers.get("warc-target-uri")))
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"])


def read_packages(packages: DataFrame) -> DataFrame:
    """Sum up every record of the packages (package): page_id, payload_bytes, payload_digest,
    record_type, refers_to, url.

    Only the directory, the index and the records are read, as byte ranges.  Size and digest
    are those of the full payload, also for a revisit.  A response whose payload doesn't have
    its digest is an error.
    """
    ranges = packages.repartition("package").mapInArrow(
        _range_batches, "package string, offset long, lengths array<long>")
    return ranges.repartition("package", "offset").mapInArrow(
        _record_batches, "page_id long, payload_bytes long, payload_digest string, "
                         "record_type string, refers_to long, url string")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in a new shared folder and read the archive back."""
    return read_packages(write_packages(pages, work_dir(pages.sparkSession, "web-archive")))
