"""Web archives: capture pages, and normalise archives that are one gzip stream.

Readers can only seek in an archive whose records are gzip members of their own.
The normaliser inflates a whole-file stream once, writes every record as a member
and a sidecar index of their offsets.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

GZIP = 31  # zlib's window setting for gzip members
PIECE = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One record: version line, headers, block and the two line ends that close it."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END + block + END


def record_name(page: str | None) -> str:
    return f"<urn:page:{quote(page or '')}>"


def response(page: str | None, url: str | None, payload: bytes, date: str) -> bytes:
    """A page as a response record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    headers = {"WARC-Type": "response", "WARC-Record-ID": record_name(page), "WARC-Date": date}
    if url:
        headers["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~")
    headers |= {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    return record(headers, http + payload)


def as_revisit(headers: dict[str, str], block: bytes, refers_to: str) -> bytes:
    """A response whose payload stands elsewhere: its HTTP headers stay, which keep the payload's length."""
    kept = {k: v for k, v in headers.items() if k != "Content-Length"}
    kept |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_name(refers_to)}
    return record(kept, block[: block.index(END) + 4])


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields below a version or status line."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def inflate(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The bytes of a gzip file of one or more members, never more than ``PIECE`` at once."""
    stream = zlib.decompressobj(GZIP)
    for data in pieces:
        while data:
            if stream.eof:
                stream = zlib.decompressobj(GZIP)
            yield stream.decompress(data, PIECE)
            data = stream.unconsumed_tail or stream.unused_data


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record in a stream of archive bytes."""
    held = bytearray()

    def fill(until: int) -> None:
        while len(held) < until and (piece := next(pieces, None)) is not None:
            held.extend(piece)

    while True:
        while (at := held.find(END)) < 0 and (piece := next(pieces, None)) is not None:
            held.extend(piece)
        if at < 0:
            if held.strip():
                raise ValueError("the archive ends inside a record's headers")
            return
        headers = parse_headers(bytes(held[:at]))
        end = at + 4 + int(headers["Content-Length"])
        fill(end + 4)
        if len(held) < end:
            raise ValueError("the archive ends inside a record")
        yield headers, bytes(held[at + 4 : end])
        del held[: end + 4]


def _pieces(file: pa.NativeFile) -> Iterator[bytes]:
    while data := file.read(PIECE):
        yield data


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    """A shared folder given by address or absolute path."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def capture(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", roll_bytes: int = 32 << 20, level: int = 3
) -> DataFrame:
    """Writes a response record per page into archives of one gzip stream each.

    Archives hold about ``roll_bytes`` of records and lie in ``folder``, which all
    executors must reach. Returns, already written, a row per record: ``archive``,
    ``record`` (position in it), ``page`` (id as text), ``digest``, ``bytes``. A null page is
    an empty one. An attempt that is lost leaves files that no row names.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    read = pages.select(*[F.col(c).cast("string") for c in (page_id, url, html)])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _folder(folder)
        system.create_dir(path, recursive=True)
        rows: list[tuple[str, int, str | None, str, int]] = []
        file = packer = None
        size = n = 0

        def close() -> pa.RecordBatch:
            file.write(packer.flush())
            file.close()
            out = pa.record_batch(list(map(pa.array, zip(*rows, strict=True))), schema=schema)
            rows.clear()
            return out

        schema = pa.schema([("archive", pa.string()), ("record", pa.int64()), ("page", pa.string()), ("digest", pa.string()), ("bytes", pa.int64())])
        for batch in batches:
            for page, address, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file is None:
                    name, size, n = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    file, packer = system.open_output_stream(f"{path}/{name}", compression=None), zlib.compressobj(level, wbits=GZIP)
                payload = (text or "").encode()
                data = response(page, address, payload, date)
                file.write(packer.compress(data))
                rows.append((name, n, page, payload_digest(payload), len(payload)))
                size, n = size + len(data), n + 1
                if size >= roll_bytes:
                    yield close()
                    file = None
        if file:
            yield close()

    return checkpointed(read.mapInArrow(write, "archive string, record long, page string, digest string, bytes long"))


def repeated_payloads(captured: DataFrame, page_type: str, least_bytes: int = 0) -> DataFrame:
    """Records whose payload of ``least_bytes`` or more also stands in a page with a larger id.

    ``archive``, ``record``, ``refers_to``. Pages that share the largest id all keep their payload.
    """
    page = F.col("page").cast(page_type)
    own = captured.where(F.col("bytes") >= least_bytes)
    kept = own.groupBy("digest", "bytes").agg(F.max(page).alias("__kept"), F.count("*").alias("__n")).where("__n > 1 and __kept is not null")
    repeats = own.join(kept, ["digest", "bytes"]).where(~page.eqNullSafe(F.col("__kept")))
    return repeats.select("archive", "record", F.col("__kept").cast("string").alias("refers_to"))


def normalise(archives: DataFrame, source: str, target: str, revisits: DataFrame | None = None, level: int = 3) -> DataFrame:
    """Rewrites archives so that each record is a gzip member of its own.

    ``archives`` has a row per file in column ``archive``, names within ``source``. Each file is
    inflated once, as a stream, whether it is one member or many. Beside each new file in
    ``target``, NAME.idx has a JSON line per record: its offset, length and name. Records in
    ``revisits`` (archive, record, refers_to) become revisit records. Returns, already
    written, ``archive`` and ``n_records``. A damaged archive raises an error.
    """
    names = archives.select("archive").distinct()
    marks = names.select("archive", F.lit(None).cast("long").alias("record"), F.lit(None).cast("string").alias("refers_to")) if revisits is None else revisits
    lists = marks.where("record is not null").groupBy("archive").agg(F.collect_list(F.struct("record", "refers_to")).alias("marks"))
    work = checkpointed(names.join(lists, "archive", "left"))
    schema = pa.schema([("archive", pa.string()), ("n_records", pa.int64())])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (old, old_path), (new, new_path) = _folder(source), _folder(target)
                new.create_dir(new_path, recursive=True)
                refers = {m["record"]: m["refers_to"] for m in row["marks"] or []}
                name, offset, n = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                with (
                    old.open_input_stream(f"{old_path}/{row['archive']}", compression=None) as file,
                    new.open_output_stream(f"{new_path}/{name}", compression=None) as out,
                    new.open_output_stream(f"{new_path}/{name}.idx", compression=None) as index,
                ):
                    for headers, block in records(inflate(_pieces(file))):
                        whole = as_revisit(headers, block, refers[n]) if n in refers else record({k: v for k, v in headers.items() if k != "Content-Length"}, block)
                        packer = zlib.compressobj(level, wbits=GZIP)
                        member = packer.compress(whole) + packer.flush()
                        out.write(member)
                        index.write(json.dumps({"offset": offset, "length": len(member), "record": headers.get("WARC-Record-ID")}).encode() + b"\n")
                        offset, n = offset + len(member), n + 1
                yield pa.record_batch([[name], [n]], schema=schema)

    return checkpointed(work.repartition(max(1, work.count()), "archive").mapInArrow(rewrite, "archive string, n_records long"))


def read_pages(archives: DataFrame, folder: str) -> DataFrame:
    """The pages in normalised archives, each record found by its sidecar index.

    ``page`` (id as text), ``payload`` (null for revisits), ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``.
    """
    names = archives.select("archive")
    schema = pa.schema([("page", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from urllib.parse import unquote

        named = lambda v: unquote(v.removeprefix("<urn:page:").removesuffix(">")) or None
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                system, path = _folder(folder)
                rows, size = [], 0
                with system.open_input_file(f"{path}/{archive}") as file, system.open_input_stream(f"{path}/{archive}.idx", compression=None) as index:
                    for line in index.read().splitlines():
                        at = json.loads(line)
                        file.seek(at["offset"])
                        ((headers, block),) = records(inflate(iter([file.read(at["length"])])))
                        cut = block.index(END) + 4
                        payload = block[cut:] if headers["WARC-Type"] == "response" else None
                        n = int(parse_headers(block[: cut - 4])["Content-Length"]) if payload is None else len(payload)
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:") if payload is None else payload_digest(payload)
                        rows.append((named(headers["WARC-Record-ID"]), payload, n, digest, headers["WARC-Type"], named(headers.get("WARC-Refers-To", ""))))
                        size += len(block)
                        if size > 8 << 20:
                            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    columns = "page string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string"
    return names.repartition(max(1, names.count()), "archive").mapInArrow(read, columns)
