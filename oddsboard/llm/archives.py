"""WARC archives written by many tasks, the same bytes for the same rows.

Records are ordered by the digest of their payload, then by descending id. Digests spread evenly, so
ranges of them are shards of about equal size whose bounds need no sampling, and equal payloads lie
side by side: the first becomes the response and the others revisit it. Each shard is one task, which
rolls to a new file at a given compressed size.

Files are written under temporary names that no two attempts share. Only those that a finished task
reports get their final names, and the manifest, written last, names them all: readers see a whole
archive or none."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.session import cut_lineage

GZIP = 31  # window bits of zlib for one gzip member
_FILE = "name string, written string, bytes long, records long"
_RECORD = ("id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, "
           "file string, offset long, payload binary")
#: Payloads that repeat more often than this share of an average shard have their repeats dealt out.
_HOT_SHARE, _HOT_LEAST = 4, 100


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location as Spark names it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _digest(hexadecimal: str) -> str:
    return base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def _record(record_type: str, name: str, date: str, fields: list[tuple[str, str]], kind: str, block: bytes) -> bytes:
    """One record with regenerated headers, as a gzip member of its own."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    head = [("WARC-Type", record_type), ("WARC-Record-ID", f"<urn:{name}>"), ("WARC-Date", date), *fields,
            ("WARC-Block-Digest", f"sha1:{digest}"), ("Content-Type", kind), ("Content-Length", str(len(block)))]
    press = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return press.compress(text.encode()) + press.compress(block) + press.compress(b"\r\n\r\n") + press.flush()


def _name(ident: str | None, digest: str, copy: int) -> str:
    """The name of a record; ``copy`` tells rows apart that are equal in id and payload."""
    return f"record:{quote(ident or '', safe='')}:{digest}" + (f":{copy}" if copy else "")


def _id(record_name: str) -> str | None:
    return unquote(record_name.removeprefix("<urn:record:").split(":")[0]) or None


class _Rolling:
    """Files of one shard; a new one begins once the last has reached ``limit`` compressed bytes."""

    def __init__(self, folder: str, shard: int, limit: int, date: str):
        self.store, self.folder = _open(folder)
        self.shard, self.limit, self.date = shard, limit, date
        self.done: list[dict] = []
        self.out = None

    def add(self, member: bytes) -> None:
        if self.out is None:
            name = f"records-{self.shard:06d}-{len(self.done):05d}.warc.gz"
            self.done.append({"name": name, "written": f"{uuid.uuid4().hex}.{name}", "bytes": 0, "records": -1})
            self.out = self.store.open_output_stream(f"{self.folder}/{self.done[-1]['written']}", compression=None)
            self.add(_record("warcinfo", f"file:{name}", self.date, [("WARC-Filename", name)], "application/warc-fields", b"format: WARC File Format 1.1\r\n"))
        self.out.write(member)
        self.done[-1]["bytes"] += len(member)
        self.done[-1]["records"] += 1
        if self.done[-1]["bytes"] >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None


def write_archives(records: DataFrame, path: str, *, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                   date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, file_bytes: int = 1 << 30, shards: int | None = None) -> None:
    """Writes a record for every row into gzipped WARC files at ``path``, a new folder.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is a
    response that holds the payload, and the others are revisits that name it; smaller payloads are
    written each. Equal rows, ``date``, ``file_bytes`` and ``shards`` (by default the session's
    number of shuffle partitions) give equal files. A null payload is an empty one; rows without an
    id come after all others, rows without an address have their record's name as address. Of rows
    equal in id and payload one is the response. Other columns are not written."""
    spark = records.sparkSession
    n = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    payload = F.coalesce(F.col(f"`{payload_column}`").cast("binary"), F.lit(b""))
    rows = records.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{url_column}`").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})

    copies = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.count("*").alias("copies"), F.max("id").alias("largest"))
    copies = cut_lineage(copies.where(F.col("copies") > _HOT_LEAST), "repeated-payloads")
    hot = copies.where(F.col("copies") > records.count() // (_HOT_SHARE * n))  # fewer than _HOT_SHARE * n rows
    moved = F.col("largest").isNotNull() & ~F.col("id").eqNullSafe(F.col("largest"))
    home = F.floor(F.conv(F.substring("digest", 1, 8), 16, 10).cast("long") * n / (1 << 32))
    dealt = rows.join(F.broadcast(hot.select("digest", "largest")), "digest", "left").select(
        F.when(moved, F.pmod(F.xxhash64("id"), F.lit(n))).otherwise(home).cast("int").alias("shard"),
        "digest", F.col("id"), F.col("id").cast("string").alias("name"), "url", "size",
        F.when(~moved, F.col("payload")).alias("payload"), F.when(moved, F.col("largest").cast("string")).alias("refers_to"))
    ordered = dealt.repartitionById(n, "shard").sortWithinPartitions("digest", F.desc_nulls_last("id")).drop("id")
    scratch = f"{path.rstrip('/')}/_temporary-{uuid.uuid4().hex}"
    store, folder = _open(scratch)
    store.create_dir(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, last, first, copy = None, None, None, 0
        for batch in batches:
            for shard, digest, ident, url, size, content, target in zip(*batch.columns, strict=True):
                ident, code, size, target = ident.as_py(), _digest(digest.as_py()), size.as_py(), target.as_py()
                files = files or _Rolling(scratch, shard.as_py(), file_bytes, date)
                copy = copy + 1 if last == (code, ident) else 0
                content = content.as_buffer() if content.is_valid else None
                if content is not None:
                    if first is not None and first[0] == code and size >= least_bytes:
                        content, target = None, first[1]
                    else:
                        first = (code, ident)
                last = (code, ident)
                name = _name(ident, code, copy)
                address = quote(url.as_py() or f"urn:{name}", safe="!#$%&'()*+,/:;=?@[]~")
                fields = [("WARC-Target-URI", address), ("WARC-Payload-Digest", f"sha1:{code}")]
                block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
                if content is None:
                    fields += [("WARC-Refers-To", f"<urn:{_name(target, code, 0)}>"),
                               ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
                else:
                    block += content
                files.add(_record("response" if content is not None else "revisit", name, date, fields, "application/http;msgtype=response", block))
        if files:
            files.close()
            yield pa.RecordBatch.from_pylist(files.done)

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(path.rstrip("/"))
        for batch in batches:
            for name, written in zip(batch["name"].to_pylist(), batch["written"].to_pylist(), strict=True):
                source = f"{folder}/{scratch.rsplit('/', 1)[1]}/{written}"
                if store.get_file_info(source).type != fs.FileType.NotFound:  # else an earlier attempt has moved it
                    store.move(source, f"{folder}/{name}")
            yield batch

    reported = cut_lineage(ordered.mapInArrow(write, _FILE), "archive-files")
    named = cut_lineage(reported.mapInArrow(commit, _FILE), "archive-names")
    named.drop("written").coalesce(1).sortWithinPartitions("name").write.parquet(f"{path.rstrip('/')}/manifest")
    store.delete_dir(folder)


def _members(stream: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each gzip member of a file."""
    data, at = stream.read(1 << 20), 0
    while data:
        unpack, parts, start = zlib.decompressobj(GZIP), [], at
        while not unpack.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpack.decompress(data))
            at += len(data) - len(unpack.unused_data)
            data = unpack.unused_data or stream.read(1 << 20)
        yield start, b"".join(parts)


def _parsed(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields of a record and its block."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode():
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return fields, block


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """The records of the files that the manifest at ``path`` names, with the place of each; digests are checked.

    ``id`` and ``refers_to`` are text; an empty id reads as null. ``payload`` is null for revisits, and for
    all records without ``payloads``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(path.rstrip("/"))
        for batch in batches:
            for name in batch["name"].to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                    for offset, raw in _members(stream):
                        fields, block = _parsed(raw)
                        if fields["WARC-Type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rsplit(b"Content-Length: ", 1)[1])
                        target = fields.get("WARC-Refers-To")
                        code = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if target is None and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, code):
                            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
                        rows.append({"id": _id(fields["WARC-Record-ID"][:-1]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                                     "payload_bytes": size, "payload_digest": code, "refers_to": target and _id(target[:-1]),
                                     "file": name, "offset": offset, "payload": payload if payloads and target is None else None})
                        held += len(payload) if payloads else 256
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in map(str.split, _RECORD.split(", "))])
    files = spark.read.parquet(f"{path.rstrip('/')}/manifest").select("name")
    return files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(read, _RECORD)
