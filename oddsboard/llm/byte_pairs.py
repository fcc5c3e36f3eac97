"""Byte-level BPE encoding and decoding of a corpus, with each distinct word encoded once.

Texts are cut into words in blocks of documents. A block keeps the position of every word as a
code into its own word list; only the word lists are shuffled, by word, so all mentions of a word
meet in one task that encodes it once. The ids return to their blocks, where the positions put them
in order. Word lists and positions travel as packed rows, far smaller than one row per word."""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsboard.llm.batches import BoundedCache, slices, worker_cache
from oddsboard.llm.pretokens import byte_level_pieces
from oddsboard.session import fresh_location

#: Split pattern of the vocabularies: contractions, words, numbers and signs with a blank before them, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ROW = "block long, bucket int, ids array<long>, offsets array<int>, data binary"
#: Bytes of text whose words form one block; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Bytes and id of each token, from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


def _encoder(rank_file: bytes):
    held = worker_cache("byte-pair encoders")
    key = zlib.crc32(rank_file)
    if key not in held:
        import tiktoken

        held[key] = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={}).encode_ordinary
    return held[key]


def _pack(sizes: np.ndarray, data: bytes) -> bytes:
    """Small numbers and bytes in one compressed string; equal bytes of the numbers lie together."""
    planes = sizes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return zstandard.compress(np.int32(len(sizes)).tobytes() + planes + data, 3)


def _unpack(packed: bytes) -> tuple[np.ndarray, bytes]:
    raw = zstandard.decompress(packed)
    n = int(np.frombuffer(raw, "<i4", 1)[0])
    planes = np.frombuffer(raw, np.uint8, 4 * n, 4).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<i4").reshape(-1), raw[4 + 4 * n:]


def encode_documents(docs: DataFrame, rank_file: bytes, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` (as long) and ``ids`` (array of int) of every row. Null and empty texts have no ids;
    repeated rows are encoded each.

    The blocks are written as a table bucketed by block, so the positions, its larger part, stay
    where they are while the ids come to them."""
    n_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = 0
        for part in slices(batches, 2, BLOCK_BYTES):
            starts, codes, words = byte_level_pieces(part.column(2))
            raw = [w.encode() for w in words]
            bucket = np.array([zlib.crc32(w) % n_buckets for w in raw], dtype=np.int64)
            order = np.lexsort((-np.bincount(codes, minlength=len(raw)), bucket))
            place = np.arange(len(order)) - np.searchsorted(bucket[order], bucket[order])
            code = np.empty(len(order), dtype=np.int64)  # frequent words of every bucket get small codes
            code[order] = place * n_buckets + bucket[order]
            block = (part.column(0)[0].as_py() << 32) + k
            k += 1
            rows = [{"block": block, "bucket": -1, "ids": part.column(1).to_pylist(), "offsets": starts.tolist(), "data": _pack(code[codes], b"")}]
            edges = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
            for b in np.flatnonzero(np.diff(edges)):
                own = [raw[i] for i in order[edges[b]:edges[b + 1]]]
                rows.append({"block": block, "bucket": int(b), "ids": None, "offsets": None, "data": _pack(np.array([len(w) for w in own]), b"".join(own))})
            yield _rows(rows)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file)
        known = BoundedCache(lambda words: [np.array(encoder(w.decode()), dtype="<u4").tobytes() for w in words])
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                sizes, data = _unpack(row["data"])
                ends = np.cumsum(sizes).tolist()
                out = known.get_all([data[a:b] for a, b in zip([0, *ends], ends, strict=False)])
                rows.append({**row, "data": _pack(np.array([len(i) // 4 for i in out]), b"".join(out))})
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    def assemble(places: pa.Table, lists: pa.Table) -> pa.Table:
        codes, _ = _unpack(places.column("data")[0].as_py())
        first, size, ids, n = np.zeros(n_buckets, np.int64), [], [], 0
        for bucket, data in zip(lists.column("bucket").to_pylist(), lists.column("data").to_pylist(), strict=True):
            sizes, own = _unpack(data)
            first[bucket] = n
            n += len(sizes)
            size.append(sizes)
            ids.append(own)
        size, flat = np.concatenate([np.zeros(0, np.int32), *size]).astype(np.int64), np.frombuffer(b"".join(ids), "<i4")
        begin = np.cumsum(size) - size
        starts = places.column("offsets")[0].values.to_numpy()
        tokens, edges = [], [0]
        for at in range(0, len(starts) - 1, 256):  # a few documents at a time keep the index arrays small
            bounds = starts[at:at + 257]
            own = codes[bounds[0]:bounds[-1]]
            word = first[own % n_buckets] + own // n_buckets
            count = size[word]
            stop = np.cumsum(count)
            tokens.append(flat[np.repeat(begin[word] - stop + count, count) + np.arange(count.sum())])
            edges += (edges[-1] + np.r_[0, stop][bounds[1:] - bounds[0]]).tolist()
        return pa.table({"doc_id": places.column("ids")[0].values,
                         "ids": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(tokens), pa.int32()))})

    texts = docs.select(F.spark_partition_id().alias("part"), F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    spark, name = docs.sparkSession, f"word_lists_{uuid.uuid4().hex}"  # only tables can be bucketed
    texts.mapInArrow(cut, _ROW).write.bucketBy(n_buckets, "block").option("path", fresh_location(spark, "word-lists")).saveAsTable(name)
    pieces = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its files stay and are what is read
    encoded = pieces.where("bucket >= 0").select("block", "bucket", "data").repartition(n_buckets, "bucket").mapInArrow(
        encode, "block long, bucket int, data binary")
    return pieces.where("bucket < 0").groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(assemble, "doc_id long, ids array<int>")


def _rows(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
        [("block", pa.int64()), ("bucket", pa.int32()), ("ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int32())), ("data", pa.binary())]))


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id, ids, data``: the ids joined with the table of token bytes, which has the fixed size
    of the vocabulary. ``data`` is binary, as ids may stand for incomplete characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: t for t, i in read_ranks(rank_file).items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                data = [b"".join(map(tokens.__getitem__, ids.values.to_pylist())) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")
