"""Legacy ARC web archives, converted to WARC.

An ARC file starts with a version block whose last line names the fields of all
record headers; version 1 has five, version 2 ten. A record is a header line,
as many bytes as its last field declares, and a line feed. Each becomes a WARC
record with an identifier, a timestamp, a type and digests made from it. Of
records with equal payloads only one is stored; the others become revisits that
refer to it.

Files are read as streams, each in one task, and a record at a time, so memory
doesn't depend on their size. A task writes files with names of its own, and
only those it reports count, so a repeated task does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import fresh_dir, prepare, stored
from quire.storage import ObjectStore, filesystem, qualified

#: Smaller payloads are stored each time.
LEAST_REVISIT_BYTES = 1000
#: Bytes of records after which a task starts its next file.
FILE_BYTES = 256 << 20

_LENGTH = re.compile(rb"^content-length:\s*([0-9]+)", re.IGNORECASE | re.MULTILINE)
_INDEX = "path string, number bigint, rank bigint, payload_bytes bigint, payload_sha1 string"
_RECORD = ("record_id string, record_type string, url string, date string, rank bigint, payload_bytes bigint, "
           "payload_sha1 string, refers_to_id string")


@dataclass(slots=True)
class ArcRecord:
    fields: dict[str, str]
    content: bytes

    def parts(self) -> tuple[bytes, bytes]:
        """HTTP headers (empty for other protocols) and payload."""
        if not self.content.startswith(b"HTTP/"):
            return b"", self.content
        head, gap, payload = self.content.partition(b"\r\n\r\n")
        return head + gap, payload


def read_arc(stream) -> Iterator[ArcRecord]:
    """The records of an uncompressed ARC stream, its version block left out."""
    first = stream.readline().split()
    block = stream.read(int(first[-1]))
    names = [n.decode().lower() for n in block.split(b"\n")[1].split()]
    while line := stream.readline():
        if not line.strip():
            continue
        # Old crawlers left spaces in addresses; all other fields have none.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        fields = dict(zip(names, values, strict=True))
        yield ArcRecord(fields, stream.read(int(fields["archive-length"])))


def _open(path: str, store: ObjectStore):
    fs, inner = filesystem(path, store)
    return gzip.GzipFile(fileobj=fs.open_input_stream(inner, compression=None))


def _rank(headers: bytes, name: str) -> int | None:
    found = re.search(rb"^" + re.escape(name.encode()) + rb":\s*(-?[0-9]+)", headers, re.IGNORECASE | re.MULTILINE)
    return int(found[1]) if found else None


def record_id(path: str, number: int) -> str:
    """The identifier of an ARC record: the same for each conversion."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{number}')}>"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)],
                                      [n for n, _ in fields])


def _index(store: ObjectStore, rank_header: str):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with _open(path, store) as stream:
                    for number, record in enumerate(read_arc(stream)):
                        headers, payload = record.parts()
                        rows.append((path, number, _rank(headers, rank_header), len(payload), hashlib.sha1(payload).hexdigest()))
                        if len(rows) == 10_000:
                            yield _rows(rows, _INDEX)
                            rows = []
                yield _rows(rows, _INDEX)
    return index


def warc_record(record: ArcRecord, own_id: str, refers_to: str | None) -> bytes:
    """The WARC record of an ARC record; with ``refers_to`` a revisit, which
    has the HTTP headers but no payload."""
    headers, payload = record.parts()
    block = headers if refers_to else record.content
    date = record.fields["archive-date"].ljust(14, "0")
    kind = "revisit" if refers_to else "response" if headers else "resource"
    lines = [
        "WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {own_id}",
        f"WARC-Date: {date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        f"WARC-Target-URI: {record.fields['url']}", f"WARC-IP-Address: {record.fields['ip-address']}",
        f"WARC-Payload-Digest: {_sha1(payload)}", f"WARC-Block-Digest: {_sha1(block)}",
        f"Content-Type: {'application/http; msgtype=response' if headers else record.fields['content-type']}",
        f"Content-Length: {len(block)}"]
    if refers_to:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {refers_to}"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """One record as a gzip member of its own, as web archives hold them."""
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def _write(folder: str, store: ObjectStore):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, inner = filesystem(folder, store)
        out, size, paths = None, 0, []
        wanted = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (
            "path", "number", "to_path", "to_number")), strict=True))
        for path, rows in groupby(wanted, key=lambda r: r[0]):
            with _open(path, store) as stream:
                for record, (_, number, to_path, to_number) in zip(read_arc(stream), rows, strict=True):
                    if out is None or size > FILE_BYTES:
                        if out:
                            out.close()
                        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = fs.open_output_stream(f"{inner}/{name}", compression=None)
                        paths.append((f"{folder}/{name}",))
                    refers_to = record_id(to_path, to_number) if to_path else None
                    size += out.write(gzip_member(warc_record(record, record_id(path, number), refers_to)))
        if out:
            out.close()
        yield _rows(paths, "path string")
    return write


def convert_arc(arcs: DataFrame, rank_header: str) -> DataFrame:
    """Convert ARC files (column ``path``, gzip-compressed) to WARC files in a
    new shared folder; returns their paths.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` the record with the
    greatest number in the HTTP header ``rank_header`` is stored, the others
    refer to it; ties go to the last path and place. No files give no files.
    """
    spark = arcs.sparkSession
    prepare(spark)
    store, folder = ObjectStore.of_session(spark), qualified(spark, fresh_dir(spark, "warc"))
    fs, inner = filesystem(folder, store)
    fs.create_dir(inner, recursive=True)
    files = max(1, arcs.count())
    index = stored(arcs.repartition(files, "path").mapInArrow(_index(store, rank_header), _INDEX), "arc-index")
    large = index.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    # Only payloads that come again need a decision.
    again = (large.groupBy("payload_sha1").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("rank", "path", "number")).alias("of"))
             .where("n > 1").select("payload_sha1", F.col("of.path").alias("to_path"), F.col("of.number").alias("to_number")))
    revisit = (large.join(again, "payload_sha1")
               .where("path != to_path or number != to_number").select("path", "number", "to_path", "to_number"))
    plan = index.select("path", "number").join(revisit, ["path", "number"], "left")
    written = (plan.repartition(files, "path").sortWithinPartitions("path", "number")
               .mapInArrow(_write(folder, store), "path string"))
    return stored(written, "warc-files")


def _headers(stream) -> dict[str, str]:
    out = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _read(store: ObjectStore, rank_header: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with _open(path, store) as stream:
                    while line := stream.readline():
                        if not line.startswith(b"WARC/"):
                            continue
                        head = _headers(stream)
                        block = stream.read(int(head["content-length"]))
                        http, payload = ArcRecord({}, block).parts()
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        if head["warc-type"] == "revisit":
                            declared = _LENGTH.search(http)
                            size = int(declared[1]) if declared else None
                            digest = base64.b32decode(head["warc-payload-digest"].partition(":")[2]).hex()
                        rows.append((head["warc-record-id"], head["warc-type"], head.get("warc-target-uri"),
                                     head["warc-date"], _rank(http, rank_header), size, digest, head.get("warc-refers-to")))
                        if len(rows) == 10_000:
                            yield _rows(rows, _RECORD)
                            rows = []
                yield _rows(rows, _RECORD)
    return read


def read_warc(warcs: DataFrame, rank_header: str) -> DataFrame:
    """The records of WARC files (column ``path``): identifiers, type, address,
    date, the number in ``rank_header``, size and SHA-1 of the full payload, and
    what a revisit refers to. Digests and sizes of stored payloads are taken from
    the payloads themselves."""
    store = ObjectStore.of_session(warcs.sparkSession)
    return warcs.repartition(max(1, warcs.count()), "path").mapInArrow(_read(store, rank_header), _RECORD)
