"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at a few differing bits.

Two fingerprints that differ in at most three bits agree in at least one of four 16-bit segments,
and in at least one quarter of the other 48 bits. Each distinct fingerprint is dealt out under
those 16 pairs of segments, so partners always meet while rows grow in proportion to the input.
Within a group the fingerprints are sorted by Gray rank, which puts similar ones side by side. A
tree over that order keeps in each node the bits that all fingerprints below it share; whole
groups are passed over once the shared bits of two nodes differ too much."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsboard.llm.batches import slices
from oddsboard.llm.components import components
from oddsboard.session import cut_lineage

SEGMENTS = 4
LEAF, FANOUT = 32, 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    else:
        grams = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(g, 42) for g in grams], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code word in the Gray-code sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Shared-bit masks and patterns, from the leaves up to a single node."""
    starts = np.arange(0, len(codes), LEAF)
    every, some = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
    levels = [(~(every ^ some), every)]
    while len(every) > 1:
        starts = np.arange(0, len(every), FANOUT)
        every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
        levels.append((~(every ^ some), every))
    return levels


def _leaf_pairs(codes: np.ndarray, bits: int) -> np.ndarray:
    """Pairs of leaves whose shared bits differ in at most ``bits`` places, found from the root down."""
    levels = _levels(codes)
    pairs = np.zeros((1, 2), dtype=np.int64)
    for mask, pattern in reversed(levels[:-1]):
        step = np.arange(FANOUT)
        left = pairs[:, :1, None] * FANOUT + step[None, :, None]
        right = pairs[:, 1:, None] * FANOUT + step[None, None, :]
        pairs = np.stack([a.reshape(-1) for a in np.broadcast_arrays(left, right)], axis=1)
        pairs = pairs[(pairs[:, 0] <= pairs[:, 1]) & (pairs[:, 1] < len(mask))]
        a, b = pairs[:, 0], pairs[:, 1]
        apart = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b])
        pairs = pairs[apart <= bits]
    return pairs


def linked_roots(codes: np.ndarray, bits: int) -> np.ndarray:
    """For fingerprints in Gray order, the index of the first member of each one's linked set."""
    root = np.arange(len(codes))
    for a, b in _leaf_pairs(codes, bits):
        x, y = codes[a * LEAF:(a + 1) * LEAF], codes[b * LEAF:(b + 1) * LEAF]
        i, j = np.nonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= bits)
        i, j = i + a * LEAF, j + b * LEAF
        while len(i):
            apart = root[i] != root[j]
            i, j = i[apart], j[apart]
            if len(i):
                keep, gone = sorted((root[i[0]], root[j[0]]))
                root[root == gone] = keep
    return root


def fingerprints(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, code``: the fingerprint of every row as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            codes = np.array([fingerprint(t, shingle) for t in part.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(compute, "doc_id long, code long")


def near_links(codes: DataFrame, bits: int) -> DataFrame:
    """Links ``a, b`` between the ids of distinct fingerprints (columns ``code, id``) that connect
    exactly those linked at ``bits`` or fewer differing bits."""
    if not 0 <= bits < SEGMENTS:
        raise ValueError(f"bits must lie between 0 and {SEGMENTS - 1}")
    code = F.col("code")
    keys = []
    for i in range(SEGMENTS):
        turned = F.shiftleft(code, 16 * i).bitwiseOR(F.shiftrightunsigned(code, 64 - 16 * i)) if i else code
        for j in range(SEGMENTS):
            quarter = F.shiftrightunsigned(turned, 12 * j).bitwiseAND(F.lit(0xFFF))
            segment = F.shiftrightunsigned(turned, 48)
            keys.append(segment * 65_536 + quarter * 16 + F.lit(SEGMENTS * i + j))
    dealt = codes.select(F.explode(F.array(*keys)).alias("key"), "code", "id").repartition("key").sortWithinPartitions("key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: np.ndarray, codes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            stops = np.r_[starts[1:], len(keys)]
            a, b = [], []
            for s, e in zip(starts[stops - starts > 1], stops[stops - starts > 1], strict=True):
                order = np.argsort(gray_rank(codes[s:e]))
                own, root = ids[s:e][order], linked_roots(codes[s:e][order], bits)
                moved = root != np.arange(len(root))
                a.append(own[moved])
                b.append(own[root[moved]])
            empty = np.zeros(0, dtype=np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([empty, *a])), pa.array(np.concatenate([empty, *b]))], ["a", "b"])

        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key, code, own = (c.to_numpy() for c in batch.columns)
            last = int(np.searchsorted(key, key[-1]))  # rows of the last key may go on in the next batch
            if last:
                whole = [*held, (key[:last], code[:last], own[:last])]
                yield links(*(np.concatenate(x) for x in zip(*whole, strict=True)))
                held = []
            held.append((key[last:], code[last:], own[last:]))
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held, strict=True)))

    def unsigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search(pa.RecordBatch.from_arrays([b.column(0), pa.array(b.column(1).to_numpy().view(np.uint64)), b.column(2)],
                                                     ["key", "code", "id"]) for b in batches)

    return dealt.mapInArrow(unsigned, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                    bits: int = 3) -> DataFrame:
    """``doc_id, code, component_id`` of every row.

    Documents link when their fingerprints differ in ``bits`` or fewer bits; the component id is the
    smallest id reachable by links. Equal fingerprints are one node of the search, whatever their
    number. Null and empty texts have fingerprint 0 and link like any other; a row without an id has
    the component of its fingerprint. Ids are read as long."""
    prints = cut_lineage(fingerprints(docs, id_column=id_column, text_column=text_column, shingle=shingle), "fingerprints")
    distinct = cut_lineage(prints.groupBy("code").agg(F.min("doc_id").alias("id")), "codes")
    found = components(near_links(distinct.where("id is not null"), bits))
    classes = cut_lineage(distinct.join(found, distinct.id == found.node, "left").select(
        "code", F.coalesce("component", "id").alias("component_id")), "classes")
    return prints.join(classes, "code", "left").select("doc_id", "code", "component_id")


def keep_one(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one row of each component, all columns unchanged: the one with the smallest id.

    Of rows that repeat this id one stays. Rows without an id go where a row with one is linked to them;
    else one row stays of those with the same fingerprint."""
    found = cut_lineage(near_duplicates(docs, id_column=id_column, text_column=text_column, shingle=shingle, bits=bits), "components")
    ident = F.col(f"`{id_column}`")
    gone = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct()
    kept = docs.join(gone, ident.cast("long") == F.col("_gone"), "left_anti")
    heads = found.where("doc_id <=> component_id")
    repeated = cut_lineage(heads.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty() and found.where("doc_id is null").isEmpty():
        return kept
    # A row number tells these few apart, so they are written with it once.
    again = docs.join(repeated.select(F.col("doc_id").alias("_again")), ident.cast("long") == F.col("_again"), "left_semi")
    odd = cut_lineage(again.union(docs.where(ident.isNull())).select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), ident.cast("long").alias("id"), F.monotonically_increasing_id().alias("place")), "repeated-rows")
    codes = odd.select("place", F.col(f"row.`{text_column}`").alias("text"))
    codes = fingerprints(codes, id_column="place", shingle=shingle).withColumnRenamed("doc_id", "place")
    linked = found.where("doc_id is null and component_id is not null").select("code").distinct()
    first = odd.select("id", "place").join(codes, "place").join(linked.withColumn("linked", F.lit(True)), "code", "left")
    first = first.where("id is not null or linked is null").groupBy("id", F.when(F.col("id").isNull(), F.col("code"))).agg(F.min("place").alias("place"))
    single = odd.join(first.select("place"), "place", "left_semi").select("row.*")
    others = kept.where(ident.isNotNull()).join(repeated.select(F.col("doc_id").alias("_again")), ident.cast("long") == F.col("_again"), "left_anti")
    return others.union(single)
