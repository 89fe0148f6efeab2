"""WARC records in ZIP packages: reading them in place, and packing web pages into them.

A package is a ZIP file that holds a WARC file and an index of its records, both stored as
they are. So a record can be read by its place in the package: the reader takes the ZIP
directory and the index from each package, deals the records' byte ranges over all tasks,
and each task reads only its own ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import durable, ship_library

PACKAGE_BYTES = 8 << 20
RANGE_BYTES = 1 << 20
TASK_BYTES = 32 << 20
LEAST_REVISIT = 100

_WARC = re.compile(r"\.warc(\.gz)?$")
_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP file begins, and its length.

    ``file`` can seek and read. Sizes and places beyond 4 GB come from the ZIP64 records.
    Compressed members are left out, as parts of them cannot be read on their own; a compressed
    WARC file is an error.
    """
    size = file.seek(0, 2)
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    file.seek(max(0, tail_at + end - 20))
    locator = file.read(20)
    if locator[:4] == _LOCATOR64:
        file.seek(struct.unpack_from("<Q", locator, 8)[0])
        record = file.read(56)
        if record[:4] != _END64:
            raise ValueError("the ZIP64 end record is not where its locator says")
        length, start = struct.unpack_from("<QQ", record, 40)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    while directory[at : at + 4] == _ENTRY:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        place, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                place = next(wide) if place == 0xFFFFFFFF else place
            extra = extra[4 + n :]
        at += 46 + n_name + n_extra + n_comment
        if method and _WARC.search(name):
            raise ValueError(f"{name} is compressed in its package; it must be stored to be read in place")
        if method == 0:
            file.seek(place)
            head = file.read(30)
            if head[:4] != _LOCAL:
                raise ValueError(f"{name} is not where the ZIP directory says")
            found[name] = place + 30 + sum(struct.unpack_from("<HH", head, 26)), packed
    return found


def records(data: bytes) -> Iterator[dict]:
    """The WARC records in a run of bytes, plain or compressed record by record."""
    while data:
        if data[:2] == b"\x1f\x8b":
            unpack = zlib.decompressobj(wbits=31)
            record, data = unpack.decompress(data), unpack.unused_data
        else:
            head = data.index(b"\r\n\r\n") + 4
            length = int(re.search(rb"(?im)^content-length: *(\d+)", data[:head])[1])
            record, data = data[: head + length], data[head + length :].lstrip(b"\r\n")
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
        fields = {name.lower(): value for name, value in fields.items()}
        block = block[: int(fields["content-length"])]
        http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        kind, digest, size = fields["warc-type"], fields.get("warc-payload-digest", ""), len(payload)
        if kind == "revisit":
            told = re.search(rb"(?im)^content-length: *(\d+)", http)
            size, payload = int(told[1]) if told else None, None
        else:
            own = hashlib.sha256(payload).hexdigest()
            if digest.startswith("sha256:") and digest[7:] != own:
                raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
            digest = f"sha256:{own}"
        yield {
            "record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": digest, "payload_bytes": size, "payload": payload,
        }


def _open(path: str):
    system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
    return system.open_input_file(name)


def _ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of about a megabyte that begin and end with a record, from each package's index."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows = []
            with _open(path) as file:
                members = stored_members(file)
                cuts = {name: {0, size} for name, (_, size) in members.items() if _WARC.search(name)}
                for name, (start, size) in members.items():
                    if name.endswith(".cdxj"):
                        file.seek(start)
                        for line in file.read(size).decode().splitlines():
                            entry = json.loads(line[line.index("{") :])
                            held = cuts.get(f"archive/{entry['filename']}")
                            if held is not None:
                                held.add(int(entry["offset"]))
            for name, places in cuts.items():
                begin = 0
                for place in sorted(places)[1:]:
                    if place - begin >= RANGE_BYTES or place == members[name][1]:
                        rows.append({"path": path, "start": members[name][0] + begin, "length": place - begin})
                        begin = place
            yield pa.RecordBatch.from_pylist(
                [r for r in rows if r["length"]],
                pa.schema([("path", pa.string()), ("start", pa.int64()), ("length", pa.int64())]),
            )


_RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with _open(row["path"]) as file:
                file.seek(row["start"])
                yield pa.RecordBatch.from_pylist(list(records(file.read(row["length"]))), _RECORD)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every WARC record of the packages in a folder.

    Columns: ``record_id``, ``record_type``, ``uri``, ``refers_to``, ``payload_digest``
    (``sha256:`` and hexadecimal digits), ``payload_bytes`` and ``payload``. A revisit has no
    payload of its own; its digest and size are those of the record it refers to. The folder
    can be in any store that pyarrow opens (shared folders, HDFS, S3 and others). A payload
    that does not match its digest, a broken package, or a WARC file that is compressed in its
    package fails the job.
    """
    ship_library(spark)
    packages = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    ranges = durable(packages.mapInArrow(_ranges, "path string, start long, length long"))
    # The ranges are small, whatever they stand for: only a number of partitions by their bytes spreads the reading.
    total = ranges.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(total // TASK_BYTES + 1, min(ranges.count(), spark.sparkContext.defaultParallelism), 1)
    return ranges.repartition(tasks, "path", "start").mapInArrow(
        _read, "record_id string, record_type string, uri string, refers_to string, payload_digest string, "
        "payload_bytes long, payload binary",
    )


def _record(row: dict) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + row["payload"]
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Payload-Digest: sha256:{row['digest']}", "Content-Type: application/http;msgtype=response",
    ]
    if row["uri"]:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", "%20", row["uri"]))
    if revisit:
        lines += [
            f"WARC-Refers-To: <{row['refers_to']}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    lines.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def _package(packed: list[bytes], index: list[str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(zipfile.ZipInfo("archive/data.warc.gz"), b"".join(packed))
        package.writestr(zipfile.ZipInfo("indexes/index.cdxj"), "\n".join(index))
        package.comment = b"\n"
    # The text writer ends each file with a line break: it is the package's comment.
    return out.getvalue()[:-1]


def _packages(package_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, index, size = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                for row in batch.slice(start, 200).to_pylist():
                    record = _record(row)
                    entry = {"filename": "data.warc.gz", "offset": size, "length": len(record), "digest": row["digest"]}
                    index.append(f"{row['record_id']} {json.dumps(entry)}")
                    packed.append(record)
                    size += len(record)
                    if size >= package_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array([_package(packed, index)], pa.binary())], names=["value"])
                        packed, index, size = [], [], 0
        if packed:
            yield pa.RecordBatch.from_arrays([pa.array([_package(packed, index)], pa.binary())], names=["value"])

    return run


def _urn(name: str) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")))


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    package_bytes: int = PACKAGE_BYTES,
) -> None:
    """Pack web pages into WARC packages of about ``package_bytes`` in a new folder.

    Each row becomes a record ``urn:page:<id>`` with the page in UTF-8 (null: empty). Of
    equal pages of at least 100 bytes only the one with the least id is stored; the others
    become revisits that refer to it. Rows that repeat the least id are stored again. A null
    id comes after all others; equal pages with only null ids are all stored.
    """
    ship_library(pages.sparkSession)
    pages = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("uri"), F.encode(F.coalesce(html_col, F.lit("")), "utf-8").alias("payload")
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    first = pages.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").select("digest", "first")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    rows = pages.join(first, "digest", "left").select(
        _urn("id").alias("record_id"), "uri", F.when(revisit, _urn("first")).alias("refers_to"), "digest", "size",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    packages = rows.mapInArrow(_packages(package_bytes), "value binary").select(F.col("value").cast("string"))
    packages.write.option("maxRecordsPerFile", 1).text(folder)
