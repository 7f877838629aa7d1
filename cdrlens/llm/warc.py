"""Web archives whose records can be read one at a time.

Some crawlers compress a whole WARC file as one gzip stream, so that reading its last record
means inflating everything before it. ``normalise_archives`` inflates such a stream once,
writes every record as a gzip member of its own and keeps an offset index beside the archives.
A stream cannot be entered in the middle, so an archive is the unit of work; records pass one
by one and an archive is never held in memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 18
PART_BYTES = 4_000_000
INDEX_SCHEMA = "archive string, part int, offset long, length long, record_id string"


def record(headers: dict[str, str], payload: bytes) -> bytes:
    """One uncompressed WARC record; the length header is added."""
    lines = ["WARC/1.0", *[f"{k}: {v}" for k, v in headers.items()], f"Content-Length: {len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The plain content of a gzip stream of one or more members."""
    engine = zlib.decompressobj(31)
    for chunk in chunks:
        while chunk:
            plain = engine.decompress(chunk, CHUNK)
            if plain:
                yield plain
            if engine.eof:
                chunk, engine = engine.unused_data, zlib.decompressobj(31)
            else:
                chunk = engine.unconsumed_tail
    rest = engine.flush()
    if rest:
        yield rest


def headers_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def split_records(plain: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and full bytes of each record of a plain WARC stream.

    A stream that ends inside a record raises ValueError.
    """
    source, held = iter(plain), bytearray()

    def fill() -> bool:
        more = next(source, None)
        held.extend(more or b"")
        return more is not None

    while True:
        while held[:1] in (b"\r", b"\n"):
            del held[:1]
        searched = 0
        while (end := held.find(b"\r\n\r\n", max(0, searched - 3))) < 0:
            searched = len(held)
            if not fill():
                if held.strip():
                    raise ValueError("archive ends inside a record's header")
                return
        fields = headers_of(bytes(held[:end]))
        size = end + 4 + int(fields["content-length"]) + 4
        while len(held) < size:
            if not fill():
                raise ValueError("archive ends inside a record")
        yield fields, bytes(held[:size])
        del held[:size]


def member(data: bytes) -> bytes:
    """A gzip member; without a time stamp, so that a repeated run writes the same bytes."""
    engine = zlib.compressobj(6, zlib.DEFLATED, 31)
    return engine.compress(data) + engine.flush()


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of rewritten archives, each with the index of its records."""
    for batch in batches:
        for archive, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            chunks = (content[k : k + CHUNK] for k in range(0, len(content or b""), CHUNK))
            part, written, entries = 0, bytearray(), []
            for fields, data in split_records(inflate(chunks)):
                packed = member(data)
                entries.append({"offset": len(written), "length": len(packed), "record_id": fields.get("warc-record-id")})
                written += packed
                if len(written) >= PART_BYTES:
                    yield _part(archive, part, written, entries)
                    part, written, entries = part + 1, bytearray(), []
            if entries:
                yield _part(archive, part, written, entries)


_ENTRY = pa.struct([("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string())])


def _part(archive: str, part: int, written: bytearray, entries: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([archive]), pa.array([part], pa.int32()), pa.array([bytes(written)], pa.binary()), pa.array([entries], pa.list_(_ENTRY))],
        ["archive", "part", "content", "entries"],
    )


def normalise_archives(archives: DataFrame, target: str) -> DataFrame:
    """Rewrite whole-stream archives, given as ``archive, content``, under the folder ``target``.

    ``target/archives`` holds the rewritten archives in parts of a few megabytes, and
    ``target/index`` where each record starts, how long its member is and its id. Returns the
    index. Null and empty archives have no records; a record keeps its bytes.
    """
    parts = archives.select("archive", "content").mapInArrow(
        _normalise, "archive string, part int, content binary, entries array<struct<offset:long,length:long,record_id:string>>"
    )
    parts.write.parquet(f"{target}/archives")
    spark = archives.sparkSession
    written = spark.read.parquet(f"{target}/archives")
    written.select("archive", "part", F.inline("entries")).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{target}/index")


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, entries in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            ids, payloads = [], []
            for entry in entries:
                data = zlib.decompress(content[entry["offset"] : entry["offset"] + entry["length"]], 31)
                ids.append(entry["record_id"])
                payloads.append(data[data.index(b"\r\n\r\n") + 4 : -4])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(payloads, pa.binary())], ["record_id", "payload"])


def read_records(spark, target: str, wanted: DataFrame | None = None) -> DataFrame:
    """``record_id`` and ``payload`` of the records of rewritten archives, each inflated by itself.

    ``wanted`` is a selection of index rows; without it, all records are read.
    """
    parts = spark.read.parquet(f"{target}/archives")
    if wanted is None:
        return parts.select("content", "entries").mapInArrow(_read_members, "record_id string, payload binary")
    chosen = wanted.groupBy("archive", "part").agg(F.collect_list(F.struct("offset", "length", "record_id")).alias("chosen"))
    return parts.join(chosen, ["archive", "part"]).select("content", "chosen").mapInArrow(_read_members, "record_id string, payload binary")
