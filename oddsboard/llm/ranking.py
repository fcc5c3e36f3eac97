"""Ranked search: the best documents of a corpus for each of a set of texts.

Only the words of the searched texts count, so each document is first reduced to how often it holds
those (its bag). Documents with the same bag and the same length factor score alike for every item: they
form a class that is scored once, and its members follow each other by ascending id. As only the first
``top`` members of a class can be among the best ``top`` documents, each task passes on no more of them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsboard.llm.batches import filled, slices
from oddsboard.session import cut_lineage

#: Bytes of item texts searched in one pass over the documents.
ITEM_BYTES = 4 << 20
_CLASSES = 512
_LAST = 2**63 - 1  # orders documents without an id behind all others

#: What each byte of a text becomes: letters in lower case, digits, bytes of other characters, else 0 for a gap.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], dtype=np.uint8)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of each text as offsets, codes and distinct words. A word is a run of ASCII letters,
    digits and characters beyond ASCII; only A-Z are lower-cased."""
    texts = filled(texts).cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = _FOLD[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
    ends = ends - ends[0]
    inside = data > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < len(data)]
    begins[first] = inside[first]  # words end with their text
    places = np.flatnonzero(begins)
    kept = np.r_[0, np.cumsum(inside)]
    offsets = np.r_[kept[places], kept[-1]].astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    words = words.dictionary_encode()
    return np.searchsorted(places, ends), words.indices.to_numpy(), words.dictionary.cast(pa.binary())


class Items:
    """A block of items: their vocabulary, and which of them hold each of its words."""

    def __init__(self, texts: list[str | None]):
        starts, codes, self.words = terms(pa.array(texts, pa.string()))
        item = np.repeat(np.arange(len(texts)), np.diff(starts))
        held = np.unique(codes.astype(np.int64) * max(len(texts), 1) + item)
        word, self.items = np.divmod(held, max(len(texts), 1))
        self.starts = np.searchsorted(word, np.arange(len(self.words) + 1))
        self.count = len(texts)


def bags(docs: DataFrame, items: Items) -> DataFrame:
    """``doc_id, n, bag``: the words of each text, repeats included, and pairs of a vocabulary word and its
    number of occurrences as 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_words = max(len(items.words), 1)
        for part in slices(batches, 1):
            starts, codes, words = terms(part.column(1))
            known = pc.fill_null(pc.index_in(words, items.words), -1).to_numpy()[codes] if len(words) else np.zeros(0, np.int64)
            document = np.repeat(np.arange(part.num_rows), np.diff(starts))
            held, times = np.unique(document[known >= 0] * n_words + known[known >= 0], return_counts=True)
            document, word = np.divmod(held, n_words)
            packed = np.stack([word, times], axis=1).astype("<i4")
            edges = np.searchsorted(document, np.arange(part.num_rows + 1)) * 8
            column = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(packed.tobytes())])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(starts).astype(np.int64)), column], ["doc_id", "n", "bag"])

    return docs.mapInArrow(run, "doc_id long, n long, bag binary")


def document_frequencies(found: DataFrame, n_words: int) -> np.ndarray:
    """In how many documents each vocabulary word occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4")[::2], minlength=n_words)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "n"])

    out = np.zeros(n_words, dtype=np.int64)
    for r in found.select("bag").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[r.word] = r.n
    return out


def _best(rows: list[np.ndarray], top: int) -> np.ndarray:
    """Of rows (item, score, document) the first ``top`` of each item."""
    item, score, document = held = np.concatenate(rows, axis=1)
    order = np.lexsort((document, -score, item))
    item = item[order]
    return held[:, order[np.arange(len(item)) - np.searchsorted(item, item) < top]]


def score_classes(classes: DataFrame, items: Items, weights: np.ndarray, top: int) -> DataFrame:
    """``item, score, doc_id`` of the best documents in each partition. ``classes`` has ``m, bag, doc_id``,
    members of a class one after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.ones(items.count, dtype=np.int64)  # what a document must reach to be among the best
        held = [np.zeros((3, 0), dtype=np.int64)]
        for batch in batches:
            m, bag, ids = batch.column(0).to_numpy(), batch.column(1).to_pylist(), batch.column(2).to_numpy()
            new = np.array([k == 0 or m[k] != m[k - 1] or bag[k] != bag[k - 1] for k in range(len(bag))], dtype=bool)
            heads = np.flatnonzero(new)
            stops = np.r_[heads[1:], len(bag)]
            for at in range(0, len(heads), _CLASSES):
                own, stop = heads[at:at + _CLASSES], stops[at:at + _CLASSES]
                word, times = np.frombuffer(b"".join([bag[k] for k in own]), "<i4").reshape(-1, 2).astype(np.int64).T
                group = np.repeat(np.arange(len(own)), [len(bag[k]) // 8 for k in own])
                part = weights[word] * (1_000_000_000 * times // (1000 * times + 8 * m[own][group]))
                holders = items.starts[word + 1] - items.starts[word]
                place = np.repeat(items.starts[word] - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())
                scores = np.zeros(len(own) * items.count, dtype=np.int64)
                np.add.at(scores, np.repeat(group, holders) * items.count + items.items[place], np.repeat(part, holders))
                group, item = np.nonzero(scores.reshape(-1, items.count) >= floor)
                members = (stop - own)[group]
                member = np.repeat(own[group] - np.cumsum(members) + members, members) + np.arange(members.sum())
                held.append(np.stack([np.repeat(item, members), np.repeat(scores[group * items.count + item], members), ids[member]]))
                held = [_best(held, top)]
                full = np.bincount(held[0][0], minlength=items.count) == top
                worst = np.full(items.count, _LAST)
                np.minimum.at(worst, held[0][0], held[0][1])
                floor[full] = worst[full]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, held[0])), ["item", "score", "doc_id"])

    return classes.select("m", "bag", "doc_id").mapInArrow(run, "item long, score long, doc_id long")


def _search_block(docs: DataFrame, block: DataFrame, top: int) -> DataFrame:
    texts = [(k, r[0], r[1]) for k, r in enumerate(block.collect())]  # ITEM_BYTES of text at most
    items = Items([t for _, _, t in texts])
    found = cut_lineage(bags(docs, items), "bags")
    n, total = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * f + 1))) for f in document_frequencies(found, len(items.words))], dtype=np.int64)
    sized = found.where(F.octet_length("bag") > 0).select(
        F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"), "bag", F.xxhash64("bag").alias("key"), F.expr(f"10 + (90 * n * {n}L) div {max(total, 1)}L").alias("m"))
    place = F.row_number().over(Window.partitionBy("key", "m", "bag").orderBy("doc_id"))
    scored = score_classes(sized.withColumn("place", place).where(F.col("place") <= top), items, weights, top)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(k, i) for k, i, _ in texts], f"item long, item_id {block.schema[0].dataType.simpleString()}")
    return best.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, *, top: int = 10, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item the ``top`` documents with the highest score above 0,
    equal scores by ascending id.

    A word's weight is ``floor(1000 ln((2N+2)/(2df+1)))`` for N documents with words, df of which hold it. A
    document scores ``weight * (10^9 tf div (1000 tf + 8m))`` for each word of the item that it holds tf
    times, where m grows from 10 by 90 times its length over the mean length. Null and empty texts have no
    words; they are found by no item and find nothing. Rows that repeat an id are documents, or items, of
    their own; documents without an id come last among equals. Ids of documents are read as long."""
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    wanted = items.select(F.col(f"`{item_column}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = 1 + 2 * size // ITEM_BYTES
    found = None
    for k in range(n_blocks):
        part = _search_block(texts, wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k), top)
        found = part if found is None else found.union(part)
    return found
