"""Benchmark decontamination: finds and removes benchmark passages in training texts.

The normalised word n-grams of all benchmark items form a hash set that every worker holds. A
document's windows are looked up by their hash, and each hit is verified word by word. A benchmark
of more than ``BLOCK_WORDS`` words is searched in several blocks of items, one after another; what each
finds is written before the next is built, so neither the driver nor a task holds more than one."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsboard.llm.batches import coded, filled, slices, sums
from oddsboard.session import cut_lineage

BLOCK_WORDS = 4_000_000
WINDOW = 10
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words(texts: pa.Array) -> pa.Array:
    """Lists of words of each text: A-Z lower-cased, digits, letters and all non-ASCII characters kept."""
    spaced = pc.replace_substring_regex(pc.ascii_lower(filled(texts)), NOT_WORD, " ")
    return pc.split_pattern(pc.ascii_trim(spaced, " "), " ")


class Windows:
    """The windows of some benchmark items: ``window`` consecutive words, or the whole of a shorter item.

    They are kept as sorted hashes with the place of one occurrence each, about 20 bytes a word."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.items = [i for i, _ in items]
        starts, codes, self.vocabulary = coded(words(pa.array([t for _, t in items], pa.string())))
        self.codes = codes
        sizes = np.diff(starts)
        blank = pc.index(self.vocabulary, "").as_py()
        lengths = np.where(codes[starts[:-1]] == blank, 0, np.minimum(sizes, window))
        item = np.repeat(np.arange(len(items), dtype=np.int32), sizes)
        room = np.repeat(starts[1:], sizes) - np.arange(len(codes))
        self.tables = {int(n): self._table(np.flatnonzero((lengths[item] == n) & (room >= n)), int(n), item)
                       for n in np.unique(lengths) if n}

    @staticmethod
    def _hash(codes: np.ndarray, at: np.ndarray, length: int, base: np.uint64) -> np.ndarray:
        out = np.zeros(len(at), dtype=np.uint64)
        for j in range(length):
            out = out * base + codes[at + j].astype(np.uint64) + np.uint64(1)
        return out

    def _table(self, at: np.ndarray, length: int, item: np.ndarray) -> tuple:
        """Hash base, distinct hashes, a place of each, and the items of each as offsets and numbers."""
        base = _BASE
        while True:
            hashes = self._hash(self.codes, at, length, base)
            order = np.argsort(hashes, kind="stable")
            hashes, placed = hashes[order], at[order]
            new = np.r_[True, hashes[1:] != hashes[:-1]]
            first = placed[new]
            same = first[np.cumsum(new) - 1]
            if all((self.codes[placed + j] == self.codes[same + j]).all() for j in range(length)):
                break
            base = base * _BASE + np.uint64(2)  # two windows share a hash: take another one
        owners = item[placed]
        distinct = new | np.r_[True, owners[1:] != owners[:-1]]
        return base, hashes[new], first, np.r_[np.flatnonzero(new[distinct]), distinct.sum()], owners[distinct]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set[int]]]:
        """Per text its word offsets and the items found; per word whether an occurrence covers it.
        A text without words has one empty word, which is never covered."""
        starts, codes, distinct = coded(words(texts))
        known = pc.fill_null(pc.index_in(distinct, value_set=self.vocabulary), -1).to_numpy()[codes].astype(np.int64)
        real = pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)[codes]
        ends = np.repeat(starts[1:], np.diff(starts))
        unknown = np.r_[0, np.cumsum(known < 0)]
        edges = np.zeros(len(known) + 1, dtype=np.int64)
        found: list[set[int]] = [set() for _ in range(len(texts))]
        for length, (base, hashes, first, offsets, owners) in self.tables.items():
            at = np.arange(max(len(known) - length + 1, 0))
            at = at[(at + length <= ends[at]) & (unknown[at + length] == unknown[at])]
            hashed = self._hash(known, at, length, base)
            slot = np.minimum(np.searchsorted(hashes, hashed), len(hashes) - 1)
            likely = hashes[slot] == hashed
            at, slot = at[likely], slot[likely]
            equal = np.ones(len(at), dtype=bool)
            for j in range(length):
                equal &= known[at + j] == self.codes[first[slot] + j]
            at, slot = at[equal], slot[equal]
            edges[at] += 1
            edges[at + length] -= 1
            for text, k in np.unique(np.stack([np.searchsorted(starts, at, side="right") - 1, slot]), axis=1).T:
                found[text].update(owners[offsets[k]:offsets[k + 1]].tolist())
        return starts, np.cumsum(edges[:-1]) > 0, real, found


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, window: int) -> Iterator[tuple[Windows, bool]]:
    """The items in blocks of about ``BLOCK_WORDS`` words, one at a time, each with whether another one follows."""
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.size(F.split(F.lower("text"), NOT_WORD)).cast("long"))).first()[0] or 0
    n = size // BLOCK_WORDS + 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    for k in range(n):
        yield Windows([(r.item, r.text) for r in items.where(block == k).collect()], window), k + 1 < n


def find_passages(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_hit`` (words covered by benchmark passages) and the
    ``items`` whose passages occur, as sorted distinct strings.

    Null and empty texts have no words. Items without text or words never occur; of items that share
    an id one mention is given; items without an id count as hits but are not named. Rows
    pass through the blocks of a large benchmark one after another, so each is reported, whatever its id."""
    kind = docs.schema[id_column].dataType.simpleString()

    def scan(windows: Windows, more: bool) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, 1):
                starts, hit, real, found = windows.search(part.column(1))
                earlier = part.num_columns > 2
                spans = part.column(3).to_pylist() if earlier else [[] for _ in found]
                for k in range(part.num_rows):
                    own = np.flatnonzero(np.diff(np.r_[0, hit[starts[k]:starts[k + 1]].astype(np.int8), 0])) if found[k] else []
                    spans[k] = sorted([*spans[k], *({"first": int(a), "stop": int(b)} for a, b in zip(own[::2], own[1::2], strict=True))], key=lambda s: s["first"])
                known = part.column(4).to_pylist() if earlier else [[] for _ in found]
                names = [sorted({*old, *(windows.items[i] for i in f if windows.items[i] is not None)}) for old, f in zip(known, found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:1 + more], pa.array(sums(real.astype(np.int64), starts)),
                     pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())]))), pa.array(names, pa.list_(pa.string()))],
                    ["doc_id", *["text"] * more, "n_words", "spans", "items"])
        return run

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    for windows, more in _blocks(benchmark, item_column, item_text_column, window):
        text = "text string, " if more else ""
        rows = rows.mapInArrow(scan(windows, more), f"doc_id {kind}, {text}n_words long, spans array<struct<first:long,stop:long>>, items array<string>")
        rows = cut_lineage(rows, "passages") if more else rows
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, s: F.struct(F.greatest(seen.end, s.stop).alias("end"),
                                 (seen.n + F.greatest(s.stop - F.greatest(seen.end, s.first), F.lit(0))).alias("n")),
        lambda seen: seen.n)
    return rows.select("doc_id", "n_words", covered.alias("n_hit"), "items")


def remove_passages(docs: DataFrame, benchmark: DataFrame, *, text_column: str = "text", item_column: str = "item_id",
                    item_text_column: str = "text", window: int = WINDOW, whole_documents: bool = True) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage or, with ``whole_documents`` false,
    with those passages cut out of their texts. Other rows and columns stay as they are."""
    at = docs.columns.index(text_column)
    word = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")

    def cut(text: str, hit: np.ndarray) -> str:
        kept, last = [], 0
        for m, gone in zip(word.finditer(text), hit, strict=True):
            if gone:
                kept.append(text[last:m.start()])
                last = m.end()
        return "".join([*kept, text[last:]])

    def clean(windows: Windows) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, at):
                starts, hit, _, found = windows.search(part.column(at))
                if whole_documents:
                    yield part.filter(pa.array([not f for f in found]))
                else:
                    texts = part.column(at).to_pylist()
                    texts = [cut(t, hit[starts[k]:starts[k + 1]]) if found[k] else t for k, t in enumerate(texts)]
                    yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))
        return run

    rows = docs
    for windows, more in _blocks(benchmark, item_column, item_text_column, window):
        rows = rows.mapInArrow(clean(windows), docs.schema)
        rows = cut_lineage(rows, "clean-texts") if more else rows
    return rows
