"""Web pages as WARC archives: making records, normalising archives, reading them by offset.

An archive that was compressed as one gzip stream can only be read from its start. The
normaliser inflates every such file once, writes each record as a gzip member of its own
and lists the members' offsets in an index beside the archives, so that any record, or any
share of all records, can then be read directly.

Scale: Spark streams each file through its own text reader, split at blank lines, so no
file is held whole and memory is bounded by the largest record. Members are written by
the tasks; the index is committed by Spark and names only what finished tasks wrote. A
task that is run again writes under a new name, and what a lost one left is never read.
"""

from __future__ import annotations

import gzip
import io
import math
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duetto.session import saved

#: Ends the header of a record, and the record.
BLANK_LINE = "\r\n\r\n"
#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
#: Compressed bytes that one task reads back.
SLICE_BYTES = 16 << 20
READ_AHEAD = 1 << 20
BATCH_BYTES = 4 << 20

INDEX = "source string, file string, offset long, length long, record_id string, record_type string, target_uri string, complete boolean"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, payload binary"


def _header(name: str, value: Column) -> Column:
    """A header line; no line if the value is null. White space and controls in it are escaped."""
    clean = F.regexp_replace(value.cast("string"), r"[\x00-\x20\x7F]", "%20")
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), clean), F.lit(""))


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def archive_records(pages: DataFrame) -> DataFrame:
    """One WARC record per row of pages (page_id, url, html): (page_id, record), record without its last blank line.

    A record is a response with the html as its payload. Of equal payloads of 1000 bytes
    or more, only rows with the greatest page_id are; the others revisit it and carry no
    payload. Null html counts as empty, a null url gives no target; rows with a null
    page_id have an empty id and are revisits of others at most. Other columns are ignored.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("sha1"))
    copies = rows.filter(F.col("size") >= REVISIT_BYTES).groupBy("sha1")
    copies = copies.agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1 and original is not null")
    rows = rows.join(saved(copies.drop("n"), "repeated-pages"), "sha1", "left")

    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"),
        F.lit(BLANK_LINE),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        _header("WARC-Record-ID", _record_uri(F.col("page_id"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _header("WARC-Refers-To", F.when(revisit, _record_uri(F.col("original")))),
        F.lit("\r\nContent-Type: application/http;msgtype=response"),
        _header("Content-Length", F.octet_length(block)),
        F.lit(BLANK_LINE),
        block,
    )
    return rows.select("page_id", record.alias("record"))


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first of a name counts, without it folded lines are dropped."""
    fields: dict[str, str] = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), value.strip())
    return fields


def _length(fields: dict[str, str]) -> int:
    value = fields.get("content-length", "")
    return int(value) if value.isascii() and value.isdigit() else 0


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, dict[str, str], bool]]:
    """The records of one archive, given as what stands between its blank lines.

    Yields the record's bytes, its header fields and whether it is complete. A payload may
    hold blank lines of its own; its length decides. What isn't a record is passed on as
    it is, without fields.
    """
    gap = BLANK_LINE.encode()
    head = next(pieces, None)
    while head is not None:
        if not head.startswith(b"WARC/"):
            yield head, {}, False
            head = next(pieces, None)
            continue
        fields = _fields(head)
        length = _length(fields)
        block = bytearray(next(pieces, b""))
        while len(block) < length and (piece := next(pieces, None)) is not None:
            block += gap + piece
        yield head + gap + block[:length] + gap, fields, len(block) >= length
        # A payload that ends in a line break shifts the blank line after it into the next piece.
        rest = bytes(block[length:]).removeprefix(gap)
        head = rest or next(pieces, None)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def normalise_archives(spark: SparkSession, archives: str, out: str) -> DataFrame:
    """Rewrite the .gz archives in a folder so that every record is a gzip member; returns their index.

    New archives and the index (a Parquet table in its folder "index") go to the new folder
    out, which every executor must reach. The index has a row per record: source (the
    archive it came from), file, offset, length, record_id, record_type, target_uri and
    complete, false for a record that its archive cut short. Bytes that belong to no record
    become a member without id and type. Archives with many members are read as well.
    """
    pieces = spark.read.option("lineSep", BLANK_LINE).option("pathGlobFilter", "*.gz").text(archives)
    pieces = pieces.select(F.col("_metadata.file_path").alias("source"), F.col("value").cast("binary").alias("piece"))
    store, folder = fs.FileSystem.from_uri(f"{out}/archives")
    store.create_dir(folder)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(f"{out}/archives")
        for source, own in groupby(_rows(batches), itemgetter(0)):
            name = f"{uuid.uuid4().hex}.warc.gz"
            listed, offset = [], 0
            with store.open_output_stream(f"{folder}/{name}", compression=None) as file:
                for record, fields, complete in split_records(piece for _, piece in own):
                    member = _member(record)
                    file.write(member)
                    found = [fields.get(f) for f in ("warc-record-id", "warc-type", "warc-target-uri")]
                    listed.append((source, f"{out}/archives/{name}", offset, len(member), *found, complete))
                    offset += len(member)
            if listed:
                yield _batch(listed, INDEX)

    index = f"{out}/index"
    pieces.mapInArrow(rewrite, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    fields = [pair.split() for pair in ddl.split(", ")]
    arrays = [pa.array(values, ARROW_TYPES[kind]) for values, (_, kind) in zip(zip(*rows), fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def _parsed(record: bytes) -> tuple:
    """A record as a row of RECORDS."""
    head, _, block = record.removesuffix(BLANK_LINE.encode()).partition(BLANK_LINE.encode())
    fields = _fields(head)
    kind, payload, length = fields.get("warc-type"), block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(BLANK_LINE.encode())
        length = len(payload) if kind != "revisit" else _length(_fields(http))
    digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    names = [fields.get(f) for f in ("warc-target-uri", "warc-refers-to")]
    return fields.get("warc-record-id"), kind, *names, digest, length, None if kind == "revisit" else payload


def read_records(index: DataFrame) -> DataFrame:
    """The records that an index, or any part of one, points to.

    Returns record_id, record_type, target_uri, refers_to, payload_digest (as the record
    states it, without the algorithm), payload_length and payload, which is null for
    revisits: their length is that of the page they saw.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    places = index.select("file", "offset", "length").repartitionByRange(max(1, math.ceil(size / SLICE_BYTES)), "file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, weight = [], 0
        for file, own in groupby(_rows(batches), itemgetter(0)):
            store, path = fs.FileSystem.from_uri(file)
            with io.BufferedReader(store.open_input_file(path), READ_AHEAD) as archive:
                for _, offset, length in own:
                    archive.seek(offset)
                    held.append(_parsed(gzip.decompress(archive.read(length))))
                    weight += 200 + len(held[-1][-1] or b"")
                    if weight >= BATCH_BYTES:
                        yield _batch(held, RECORDS)
                        held, weight = [], 0
        if held:
            yield _batch(held, RECORDS)

    return places.sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS)


def archived_pages(index: DataFrame) -> DataFrame:
    """What an index says of archived pages: (page_id, payload_bytes, payload_digest, record_type, refers_to).

    Sizes and digests of responses are taken from the stored payloads, those of revisits
    from their records.
    """

    def page(uri: str) -> Column:
        return F.nullif(F.regexp_extract(uri, "^<urn:page:(.*)>$", 1), F.lit(""))

    return read_records(index).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
