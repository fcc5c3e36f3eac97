"""Token ids in a compact binary store with access to single documents.

A store is a folder with three Parquet tables:

- ``dictionary``: one row, the zstandard dictionary shared by all documents and its hash;
- ``blocks``: documents in ascending id order, about ``BLOCK_BYTES`` a row. ``data`` holds one
  zstandard frame per document, ``offsets`` where each begins, so one document is read by
  decompressing its own frame only; ``before`` counts the shard's ids ahead of the block;
- ``shards``: how many ids precede each shard, a contiguous range of document ids.

Parquet carries the bytes, so a store lives wherever Spark can write, and a failed or repeated task
leaves no partial files behind."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsboard.llm.batches import BoundedCache, slices, worker_cache
from oddsboard.llm.pretokens import word_level_pieces
from oddsboard.session import cut_lineage

BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 64 << 10
_BLOCK = ("shard int, first_id long, last_id long, ids array<long>, sizes array<int>, offsets array<int>, before long, width int, "
          "dictionary_hash long, data binary")


def _word_ids(tokenizer_json: str) -> BoundedCache:
    """Ids of words as little-endian bytes, encoded by the tokenizers library."""
    key = zlib.crc32(tokenizer_json.encode())
    held = worker_cache("word ids")
    if key not in held:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        last = np.zeros(tokenizer.get_vocab_size(), dtype=bool)  # tokens that end a word
        last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

        def encode(words: list[str]) -> list[bytes]:
            out = [b""] * len(words)
            plain = [i for i, w in enumerate(words) if w.isalpha()]
            if plain:  # each is one word, so one call can encode them all
                ids = np.array(tokenizer.encode(" ".join([words[i] for i in plain]), add_special_tokens=False).ids, dtype="<u4")
                ends = (np.flatnonzero(last[ids]) + 1).tolist()
                if len(ends) == len(plain):
                    data = ids.tobytes()
                    for i, a, b in zip(plain, [0, *ends], ends, strict=False):
                        out[i] = data[4 * a:4 * b]
            rest = [i for i, ids in enumerate(out) if not ids]
            for i, e in zip(rest, tokenizer.encode_batch([words[i] for i in rest], add_special_tokens=False), strict=True):
                out[i] = np.array(e.ids, dtype="<u4").tobytes()
            return out

        held[key] = BoundedCache(encode, 250_000)
    return held[key]


def encode_texts(tokenizer_json: str, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts one after another, ``end_id`` closing each, and the offsets of the texts."""
    starts, codes, words = word_level_pieces(texts)
    each = [end_id.to_bytes(4, "little"), *_word_ids(tokenizer_json).get_all(words)]
    sizes = np.array([len(x) // 4 for x in each])
    begins = np.r_[0, np.cumsum(sizes)[:-1]]
    codes = np.insert(codes.astype(np.int64) + 1, starts[1:], 0)
    count = sizes[codes]
    stops = np.cumsum(count)
    flat = np.frombuffer(b"".join(each), dtype="<u4")[np.repeat(begins[codes] - stops + count, count) + np.arange(stops[-1] if len(stops) else 0)]
    return flat, np.r_[0, stops[starts[1:] + np.arange(len(texts))]]


def write_store(docs: DataFrame, path: str, tokenizer_json: str, *, end_id: int, id_column: str = "doc_id", text_column: str = "text",
                dictionary_texts: int = 1_000) -> None:
    """Encodes every text and writes the store at ``path``, a new folder.

    The dictionary is trained on the ids of about ``dictionary_texts`` documents; it affects sizes
    only. Null texts are stored as empty ones. Ids are read as long, rows without one come first,
    and rows that repeat an id follow each other in the order of their content."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    n_vocabulary = int(max(_vocabulary_size(tokenizer_json), end_id + 1))
    width = "<u2" if n_vocabulary <= 1 << 16 else "<u4"

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            ids, at = encode_texts(tokenizer_json, part.column(1), end_id)
            yield pa.RecordBatch.from_arrays([pa.array([ids[a:b].astype(width).tobytes() for a, b in zip(at, at[1:], strict=False)])], ["ids"])

    share = min(1.0, dictionary_texts / max(texts.count(), 1))
    some = texts.where((F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000) & (F.length("text") < 50_000))
    samples = [bytes(r.ids) for r in some.mapInArrow(sample, "ids binary").collect()]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on
        dictionary = b"".join(samples)[:DICTIONARY_BYTES]
    mark = zlib.crc32(dictionary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for part in slices(batches, 1):
            ids, at = encode_texts(tokenizer_json, part.column(1), end_id)
            packed = ids.astype(width)
            frames = [press.compress(packed[a:b].tobytes()) for a, b in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(at).astype(np.int32)), pa.array(frames, pa.binary())], ["id", "size", "frame"])

    encoded = cut_lineage(texts.mapInArrow(encode, "id long, size int, frame binary"), "token-frames")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.crc32("frame")
    ordered = encoded.repartitionByRange(n, "id", tie).sortWithinPartitions("id", tie).select(F.spark_partition_id().alias("shard"), "id", "size", "frame")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, rows, held = 0, [], 0

        def block() -> pa.RecordBatch:
            ids = [r["id"] for r in rows]
            real = [i for i in ids if i is not None]
            row = {"shard": rows[0]["shard"], "first_id": min(real, default=None), "last_id": max(real, default=None), "ids": ids,
                   "sizes": [r["size"] for r in rows], "offsets": np.r_[0, np.cumsum([len(r["frame"]) for r in rows])].tolist(), "before": before,
                   "width": int(width[-1]), "dictionary_hash": mark, "data": b"".join(r["frame"] for r in rows)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("shard", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                 ("offsets", pa.list_(pa.int32())), ("before", pa.int64()), ("width", pa.int32()), ("dictionary_hash", pa.int64()), ("data", pa.binary())]))

        for batch in batches:
            for row in batch.to_pylist():
                rows.append(row)
                held += len(row["frame"])
                if held >= BLOCK_BYTES:
                    yield block()
                    before += sum(r["size"] for r in rows)
                    rows, held = [], 0
        if rows:
            yield block()

    ordered.mapInArrow(pack, _BLOCK).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(mark, bytearray(dictionary))], "hash long, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    total = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    ahead = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per output partition
    total.select("shard", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start")).coalesce(1).write.parquet(f"{path}/shards")


def _vocabulary_size(tokenizer_json: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json).get_vocab_size()


def _dictionary(spark: SparkSession, path: str) -> tuple[int, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row.hash, bytes(row.dictionary)


def read_store(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """``doc_id, start, ids`` of the documents in a store, ``ids`` as little-endian unsigned 32-bit
    integers. With ``only``, blocks outside the range of the wanted ids are not read, and other
    documents are not decompressed."""
    mark, dictionary = _dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    if only is not None:
        if not only:
            return spark.createDataFrame([], "doc_id long, start long, ids binary")
        blocks = blocks.where((F.col("last_id") >= min(only)) & (F.col("first_id") <= max(only)))
    wanted = None if only is None else frozenset(only)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for k in range(batch.num_rows):
                start, before, ids, sizes, offsets, width, of, data = (c[k].as_py() for c in batch.columns)
                if of != mark:
                    raise ValueError("the block was written with another dictionary")
                starts = np.r_[0, np.cumsum(sizes)] + start + before
                own = [i for i, d in enumerate(ids) if wanted is None or d in wanted]
                out = [np.frombuffer(press.decompress(data[offsets[i]:offsets[i + 1]]), f"<u{width}").astype("<u4").tobytes() for i in own]
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in own], pa.int64()), pa.array(starts[own].astype(np.int64)), pa.array(out, pa.binary())],
                                                 ["doc_id", "start", "ids"])

    placed = blocks.join(spark.read.parquet(f"{path}/shards"), "shard").select("start", "before", "ids", "sizes", "offsets", "width", "dictionary_hash", "data")
    return placed.mapInArrow(unpack, "doc_id long, start long, ids binary")
