"""Web archives: write pages as WARC records, and normalise archives that were compressed as one gzip stream.

A reader can only jump to a record when it is a gzip member of its own. The normaliser inflates a whole-file stream
once, record by record, writes each record as its own member and leaves an index of offsets beside the archive. Tasks
read and write archives with Arrow's file systems, so the shared folder may be any store that Arrow supports.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.llm.common import saved
from supportlake.workspace import fresh_dir

LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 64_000_000
LEVEL = 3
READ_BYTES = 1 << 20
_GZIP = 31  # zlib's window setting for gzip streams
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, records bigint"
RECORDS = "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def assign_records(pages: DataFrame) -> DataFrame:
    """Add payload size and digest, and for a page that repeats another one's payload the page that it ``revisits``.

    Of equal payloads of at least ``LEAST_SHARED_BYTES``, the page with the largest id keeps the payload. A null html
    is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html).alias("digest"))
    shared = (
        sized.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("digest", "original")
    )
    repeats = ~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull()
    return (
        sized.join(saved(shared, "shared-payloads"), "digest", "left")
        .withColumn("revisits", F.when(repeats, F.col("original")))
        .withColumn("html", F.when(~repeats, F.col("html")))
        .drop("original")
    )


def _record(page_id: str | None, url: str | None, html: str | None, size: int, digest: str, revisits: str | None) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if revisits is None:
        block += (html or "").encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if revisits is None else 'revisit'}",
        f"WARC-Record-ID: <urn:x-page:{page_id or ''}>",
        f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]')}")
    if revisits is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{revisits}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write assigned records to archives in ``folder``, each one gzip stream, and return their paths.

    A task that runs twice writes other files; the paths of the attempt that counts are returned.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{TaskContext.get().taskAttemptId()}"
        written: list[list] = []
        out = stream = None
        free = 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if free <= 0:
                    if out:
                        out.write(stream.flush())
                        out.close()
                    written.append([f"{folder}/{name}-{len(written)}.warc.gz", 0])
                    out = store.open_output_stream(f"{root}/{name}-{len(written) - 1}.warc.gz", compression=None)
                    stream, free = zlib.compressobj(LEVEL, zlib.DEFLATED, _GZIP), ARCHIVE_BYTES
                record = _record(row.page_id, row.url, row.html, row.size, row.digest, row.revisits)
                out.write(stream.compress(record))
                free -= len(record)
                written[-1][1] += 1
        if out:
            out.write(stream.flush())
            out.close()
        yield pd.DataFrame(written, columns=["path", "records"])

    columns = [F.col(c).cast("string") for c in ("page_id", "url", "html")]
    rows = records.select(*columns, "size", "digest", F.col("revisits").cast("string"))
    return saved(rows.mapInPandas(write, ARCHIVES), "archives")


def inflated_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of a gzip file, whether it is one stream or has many members, without holding more than one."""
    inflater, data = zlib.decompressobj(_GZIP), bytearray()
    need = None
    for chunk in chunks:
        while chunk:
            data += inflater.decompress(chunk)
            chunk = inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(_GZIP)
            at = 0
            while True:
                if need is None:
                    end = data.find(b"\r\n\r\n", at)
                    if end < 0:
                        break
                    need = end + 8 - at + int(_fields(bytes(data[at:end]))["content-length"])
                if len(data) - at < need:
                    break
                yield bytes(data[at : at + need])
                at, need = at + need, None
            del data[:at]
    if data:
        raise ValueError(f"the archive ends within a record, after {len(data)} of its bytes")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _chunks(stream) -> Iterator[bytes]:
    while chunk := stream.read(READ_BYTES):
        yield chunk


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member for each record, and an index of the members beside it.

    The index ``<archive>.idx`` has one JSON line for each record: offset, length, type and record id.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, root = _open(folder)
        target.create_dir(root, recursive=True)
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            made = []
            for path in batch["path"]:
                source, place = _open(path)
                name = f"{path.rpartition('/')[2].removesuffix('.warc.gz')}-{attempt}.warc.gz"
                offset, index = 0, []
                with source.open_input_stream(place, compression=None) as stream, target.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as out:
                    for record in inflated_records(_chunks(stream)):
                        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, _GZIP)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        fields = _fields(record[: record.index(b"\r\n\r\n")])
                        index.append(
                            {"offset": offset, "length": len(member), "type": fields["warc-type"], "id": fields["warc-record-id"]}
                        )
                        offset += len(member)
                with target.open_output_stream(f"{root}/{name}.idx", compression=None) as out:
                    out.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
                made.append((f"{folder}/{name}", len(index)))
            yield pd.DataFrame(made, columns=["path", "records"])

    return saved(_spread(archives).mapInPandas(rewrite, ARCHIVES), "normalised-archives")


def _spread(archives: DataFrame) -> DataFrame:
    """One archive to a task, as far as there are enough tasks."""
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(tasks, "path")


def _page_id(record_id: str | None) -> str | None:
    return record_id[len("<urn:x-page:") : -1] or None if record_id else None


def _described(record: bytes) -> tuple:
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = _fields(head)
    answer, _, payload = block.partition(b"\r\n\r\n")
    size = int(_fields(answer)["content-length"])
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    if fields["warc-type"] == "response" and (len(payload), sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
    return _page_id(fields["warc-record-id"]), size, digest, fields["warc-type"], _page_id(fields.get("warc-refers-to"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Each record of normalised archives, read at its offset in the index; payloads are checked by their digest."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, place = _open(path)
                with store.open_input_stream(f"{place}.idx", compression=None) as stream:
                    index = [json.loads(line) for line in stream.read().splitlines()]
                with store.open_input_file(place) as archive:
                    rows = [
                        _described(zlib.decompress(archive.read_at(entry["length"], entry["offset"]), _GZIP))
                        for entry in index
                    ]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])

    return _spread(archives).mapInPandas(read, RECORDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages as archives, normalise these, and describe the records that are read back, one for each row."""
    session = pages.sparkSession
    written = write_archives(assign_records(pages), fresh_dir(session, "warc-streams"))
    records = read_archives(normalise_archives(written, fresh_dir(session, "warc")))
    kind = pages.schema["page_id"].dataType
    return records.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
