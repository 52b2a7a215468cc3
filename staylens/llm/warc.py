"""Web archives: pages are written as WARC files and read back record by record.

Every record is a gzip member of its own, so an archive can be cut or joined at any record.
A page whose payload equals that of an earlier one becomes a revisit record, which names
that page and leaves the payload out.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import settle
from staylens.session import fresh_folder
from staylens.sources.files import qualified

READ_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 28  # a task starts a new archive once the last has this many bytes

PAGE_RECORDS = ("response", "revisit", "resource")

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_IDS = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the name space of URLs

MANIFEST = "archive string, records long, bytes long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, " \
          "refers_to long, verified boolean"


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode("ascii")


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a file or folder, with its scheme, that all executors can reach."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One record as WARC text: a response with its payload, or a revisit of ``original`` without."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode("ascii")
    block = http + (payload if original is None else b"")
    names = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(_IDS, f'page:{page_id}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # the tables have no time of capture
        "WARC-Target-URI": (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
        "WARC-Payload-Digest": f"sha1:{base32(hashlib.sha1(payload).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page_id is not None:
        names["Page-ID"] = str(page_id)
    if original is not None:
        names |= {"WARC-Profile": PROFILE, "Refers-To-Page-ID": str(original),
                  "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(_IDS, f'page:{original}')}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in names.items()) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition of ``pages`` (page_id, url, html, refers_to) to archives in ``folder``.

    Returns the list of archives. A task that is repeated writes files of new names, and only
    those of the attempt that succeeded are listed, so lost executors leave no half archive
    in the list.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = locate(folder)
        archive, done = None, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if archive is None:
                    file = f"pages-{uuid.uuid4().hex}.warc.gz"
                    archive, records, size = store.open_output_stream(f"{root}/{file}", compression=None), 0, 0
                page_id, url, html, original = row
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                record = _record(page_id, url, (html or "").encode("utf-8"), original)
                packed = member.compress(record) + member.flush()
                archive.write(packed)
                records, size = records + 1, size + len(packed)
                if size >= ARCHIVE_BYTES:
                    archive.close()
                    done.append((f"{folder}/{file}", records, size))
                    archive = None
        if archive is not None:
            archive.close()
            done.append((f"{folder}/{file}", records, size))
        columns = list(zip(*done)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            names=["archive", "records", "bytes"])

    folder = qualified(pages.sparkSession, folder)
    store, root = locate(folder)
    store.create_dir(root, recursive=True)
    return settle(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, MANIFEST), "archives")


class MemberReader:
    """Reads gzip members one after another without holding more than a piece of any."""

    def __init__(self, stream) -> None:
        self.stream, self.packed, self.plain, self.member = stream, b"", bytearray(), None

    def next_member(self) -> bool:
        """Go on to the next member; false at the end of the archive."""
        if self.plain or (self.member is not None and not self.member.eof and self._more()):
            raise ValueError("a member holds more than its record")
        self.packed = self.packed or self.stream.read(READ_BYTES)
        self.member = zlib.decompressobj(31) if self.packed else None
        return self.member is not None

    def _more(self) -> bool:
        """Decompress another piece; false at the end of the member."""
        while not self.member.eof:
            self.packed = self.packed or self.stream.read(READ_BYTES)
            if not self.packed:
                raise ValueError("the archive ends inside a record")
            piece = self.member.decompress(self.packed, READ_BYTES)
            self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if piece:
                self.plain += piece
                return True
        return False

    def line(self) -> bytes:
        """The next line without its end."""
        searched = 0
        while (end := self.plain.find(b"\r\n", searched)) < 0:
            searched = max(0, len(self.plain) - 1)
            if not self._more():
                raise ValueError("a record ends inside its header")
        line = bytes(self.plain[:end])
        del self.plain[:end + 2]
        return line

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.plain and not self._more():
                raise ValueError("a record is shorter than its content length")
            piece = bytes(self.plain[:size])
            del self.plain[:size]
            size -= len(piece)
            yield piece


def _header(reader: MemberReader) -> tuple[dict[str, str], int]:
    """Named fields up to the empty line, with lower-case names, and the bytes they took."""
    fields, size = {}, 2
    while line := reader.line():
        size += len(line) + 2
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def _agrees(stated: str | None, digest: bytes) -> bool:
    """Whether a stated digest is right; one that is missing or of another kind than SHA-1 in base 32 is not checked."""
    kind, _, value = (stated or "").partition(":")
    return kind.lower() != "sha1" or len(value) != 32 or value.upper() == base32(digest)


def read_records(stream) -> Iterator[tuple]:
    """The captured pages of one archive in order, as ``RECORDS`` lists their fields.

    Records about the archive or the capture, such as ``warcinfo`` and ``request``, are passed over.
    The block is framed by its content length and never held whole. ``verified`` says whether
    the block, and the payload where there is one, have the digests and the length that the
    record states. What archives of other makers leave out is taken from the payload, or null.
    """
    reader = MemberReader(stream)
    while reader.next_member():
        if not reader.line().startswith(b"WARC/"):
            raise ValueError("a record does not begin with a WARC version")
        fields, _ = _header(reader)
        kind = fields["warc-type"]
        in_payload = not fields.get("content-type", "").lower().startswith("application/http")
        block, payload, size, head = hashlib.sha1(), hashlib.sha1(), 0, b""
        for piece in reader.take(int(fields["content-length"])):
            block.update(piece)
            if not in_payload:
                head += piece
                at = head.find(b"\r\n\r\n")
                if at < 0:
                    continue
                piece, head, in_payload = head[at + 4:], head[:at], True
            payload.update(piece)
            size += len(piece)
        if b"".join(reader.take(4)) != b"\r\n\r\n":
            raise ValueError("a record does not end with two line ends")
        if kind not in PAGE_RECORDS:
            continue
        http = {name.strip().lower(): value.strip() for name, _, value in
                (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])}
        length, stated = http.get("content-length", ""), fields.get("warc-payload-digest")
        length = int(length) if length.isdigit() else None
        verified = _agrees(fields.get("warc-block-digest"), block.digest())
        if kind != "revisit":
            verified &= _agrees(stated, payload.digest()) and length in (None, size)
            length, stated = size, stated or base32(payload.digest())
        page, original = fields.get("page-id"), fields.get("refers-to-page-id")
        yield (page and int(page), fields.get("warc-target-uri", "").strip("<>") or None, length,
               stated and stated.rpartition(":")[2], kind, original and int(original), verified)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the archives that ``archives`` lists, each from its start to its end, many at a time."""
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, path = locate(name)
                rows = []
                with store.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(record)
                        if len(rows) == 4096:
                            yield _batch(rows, names, types)
                            rows = []
                if rows:
                    yield _batch(rows, names, types)

    # With a number of its own, adaptive execution does not merge this short list into one task.
    return archives.select("archive").repartition(max(1, archives.count()), "archive").mapInArrow(read, RECORDS)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the page with the smallest id that has the same payload, if it is another.

    Payloads below ``least_bytes`` are never revisits. Only digests that occur more than once
    are joined back. A repeated row of the first page stays a response like that page.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    marked = pages.select("page_id", "url", "html", F.sha1(payload).alias("_digest"), F.length(payload).alias("_size"))
    first = (marked.where(F.col("_size") >= least_bytes).groupBy("_digest")
             .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
             .where("_copies > 1").drop("_copies"))
    return (marked.join(first, "_digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") != F.col("_first"), F.col("_first")))
            .select("page_id", "url", "html", "refers_to"))


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write every page to archives and return what reading them back gives, one row per page.

    A null ``html`` is an empty payload. A page without id is written without one and reads
    back as null. The archives stay in ``folder``, by default a new one in the shared
    checkpoint folder.
    """
    folder = folder or fresh_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(with_originals(pages), folder))
