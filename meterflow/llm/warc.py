"""Web archives: writing pages as WARC records, normalising whole-file gzip, reading back.

Archives are often delivered as one gzip stream per file, which has to be
inflated from its start to reach any record. :func:`normalize` inflates such a
stream once, rewrites every record as a gzip member of its own and keeps each
member's place in a sidecar index, so that later readers fetch single records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.files import full_path, locate

END_OF_RECORD = "\r\n\r\n"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def _header(*fields: tuple[str, Column]) -> Column:
    """Header lines for the fields that are not null, then a blank line."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def with_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Adds digest, bytes and refers_to to ``pages`` (record_key, url, payload).

    Of rows whose payloads are equal and at least ``min_bytes`` long, the one
    with the largest record_key keeps its payload; the others refer to it.
    Keys that are null or repeated refer to the largest key as well; rows that
    share that key all keep their payload.
    """
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit("")))
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload").cast("long"))
    # Found from keys and digests alone. Payloads then meet them by both, so copies of one page spread over all tasks.
    keys = pages.where(F.col("bytes") >= min_bytes).select("digest", F.col("record_key").alias("key"))
    keepers = keys.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    others = keys.join(keepers.where("copies > 1"), "digest").where(~F.col("key").eqNullSafe(F.col("refers_to")))
    others = others.select(F.col("digest").alias("same"), "key", "refers_to").distinct()
    own = F.col("record_key").eqNullSafe(F.col("key")) & (F.col("digest") == F.col("same"))
    return pages.join(others, own, "left").drop("same", "key")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (of :func:`with_revisits`) as WARC files, each one gzip stream.

    A revisit record holds the HTTP header alone, whose Content-Length tells
    the length of the payload it refers to.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _header(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes"))),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    name = lambda key: F.concat(F.lit("<urn:page:"), key.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header(
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", name(F.coalesce(F.col("record_key").cast("string"), F.lit("")))),
            ("WARC-Date", F.lit(now)),
            ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
            ("WARC-Refers-To", name(F.col("refers_to"))),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("Content-Type", F.lit("application/http;msgtype=response")),
            ("Content-Length", F.octet_length("block")),
        ),
        F.col("block"),
    )
    (
        pages.withColumn("block", block)
        .select(record)
        .write.option("lineSep", END_OF_RECORD)
        .option("compression", "gzip")
        .text(path)
    )


def _fields(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The header's bytes, as they stand, and its fields by lower-case name."""
    raw, fields = [stream.readline()], {}
    while (line := stream.readline()).strip():
        raw.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join([*raw, line]), fields


def read_stream(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record of an inflated archive: its fields and its bytes, one record at a time."""
    while True:
        head, fields = _fields(stream)
        if not head.strip():
            return
        block = stream.read(int(fields.get("content-length", 0)))
        stream.read(len(END_OF_RECORD))
        yield fields, head + block + END_OF_RECORD.encode()


def normalize(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite each gzip WARC file under ``source`` with one member per record.

    Writes ``<name>`` and the sidecar ``<name>.idx`` (offset, length, record
    id, type; tab-separated) for each archive into the folder ``target``, and
    the same index as a table into its subfolder ``index``, which is returned.
    A task holds one record at a time. Files appear under their final name
    when complete, so a task that runs again replaces equal content.
    """
    target = full_path(spark, target)
    files = spark.read.format("binaryFile").load(source).select("path")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_fs, folder = locate(target)
        out_fs.create_dir(folder, recursive=True)
        for path in (p.as_py() for b in batches for p in b.column(0)):
            in_fs, name = locate(path)
            final = f"{folder}/{name.rsplit('/', 1)[-1].removesuffix('.txt.gz').removesuffix('.warc.gz')}.warc.gz"
            # Attempts of one task may overlap, so each writes under a name of its own.
            part = f"{final}.{datetime.now().timestamp():.6f}.part"
            rows, offset = [], 0
            with in_fs.open_input_stream(name, compression=None) as packed, out_fs.open_output_stream(
                part, compression=None
            ) as archive, out_fs.open_output_stream(f"{part}.idx") as index:
                for fields, record in read_stream(gzip.GzipFile(fileobj=packed)):
                    member = gzip.compress(record, 6, mtime=0)
                    archive.write(member)
                    row = (offset, len(member), fields.get("warc-record-id"), fields.get("warc-type"))
                    index.write(("\t".join(map(str, row)) + "\n").encode())
                    rows.append((f"{target}/{final.rsplit('/', 1)[-1]}", *row))
                    offset += len(member)
                    if len(rows) == 10_000:
                        yield _batch(rows, INDEX)
                        rows = []
            out_fs.move(part, final)
            out_fs.move(f"{part}.idx", f"{final}.idx")
            yield _batch(rows, INDEX)

    spread = files.repartition(max(1, files.count()))
    spread.mapInArrow(rewrite, INDEX_SCHEMA).write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


INDEX = pa.schema(
    [("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string())]
)
RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _digest(field: str) -> str:
    """The hexadecimal digest of a ``sha1:`` field, which may be written in base 32."""
    value = field.rpartition(":")[2]
    return base64.b32decode(value).hex() if len(value) == 32 else value.lower()


def _parse(member: bytes, with_payload: bool) -> tuple:
    import io

    fields, record = next(read_stream(io.BytesIO(member)))
    head_end = record.index(b"\r\n\r\n") + 4
    http_end = record.find(b"\r\n\r\n", head_end) + 4
    payload = record[http_end : -len(END_OF_RECORD)]
    digest, size = _digest(fields.get("warc-payload-digest", "")), len(payload)
    if fields.get("warc-type") == "revisit":
        _, http = _fields(io.BytesIO(record[head_end:]))
        size, payload = int(http.get("content-length", 0)), None
    elif (found := hashlib.sha1(payload).hexdigest()) != digest:
        raise ValueError(f"payload of {fields.get('warc-record-id')} has digest {found}, not {digest}")
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to"),
        digest,
        size,
        payload if with_payload else None,
    )


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that an index lists, each fetched by its offset and checked against its digest.

    A revisit has no payload of its own; its length is that of the payload it refers to.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, archive = None, None
        for batch in batches:
            rows, held = [], 0
            for path, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if path != opened:
                    store, name = locate(path)
                    opened, archive = path, store.open_input_file(name)
                archive.seek(offset)
                rows.append(_parse(zlib.decompress(archive.read(length), 31), with_payload))
                held += len(rows[-1][-1] or b"")
                if held > 16_000_000:
                    yield _batch(rows, RECORD)
                    rows, held = [], 0
            yield _batch(rows, RECORD)

    return index.select("archive", "offset", "length").mapInArrow(fetch, RECORD_SCHEMA)
