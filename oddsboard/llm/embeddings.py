"""Near-duplicate vectors by an epsilon-grid-order join.

Unit vectors whose cosine reaches the threshold lie within a distance epsilon. Vectors are sorted by
the grid cells, epsilon wide, of their leading principal dimensions and cut into blocks of that
order. Only blocks whose bounding boxes come within epsilon are joined; inside such a pair the two
sequences are halved again and again, dropping halves that are provably too far apart, before
cosines are computed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsboard.llm.components import components
from oddsboard.session import cut_lineage

DIMENSIONS = 4
BLOCK_ROWS = 2048
LEAF_ROWS = 256


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _units(column: pa.Array) -> np.ndarray:
    rows = _matrix(column)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _principal(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal directions for each vector length, from sums that partitions add up."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            for size in np.unique(sizes):
                x = _units(batch.column(0).take(pa.array(np.flatnonzero(sizes == size))))
                total[int(size)] = total.get(int(size), 0) + x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["size", "part"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[size] = total.get(size, 0) + np.frombuffer(part)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["size", "part"])

    schema = "size int, part binary"
    total: dict[int, np.ndarray] = {}
    for r in vectors.select("vector").mapInArrow(moments, schema).repartition(8).mapInArrow(merge, schema).collect():
        total[r["size"]] = total.get(r["size"], 0) + np.frombuffer(bytes(r.part)).reshape(r["size"], r["size"])
    return {size: np.linalg.eigh(t)[1][:, ::-1][:, :DIMENSIONS] for size, t in total.items()}


def _blocks(vectors: DataFrame, reach: float) -> DataFrame:
    """``vectors`` (label, size, id, copies, vector) with place and block in grid order."""
    axes = _principal(vectors)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                place = np.zeros((part.num_rows, DIMENSIONS))
                place[:, :min(size, DIMENSIONS)] = _units(part.column("vector")) @ axes[int(size)]
                cells = np.floor(place / reach).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(place)), pa.array(list(cells))], [*part.schema.names, "place", "cells"])

    schema = "label string, size int, id long, copies long, vector array<double>, place array<double>, cells array<int>"
    located = vectors.mapInArrow(locate, schema)
    order = ["label", "size", "cells", "id"]
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = located.repartitionByRange(n, *order).sortWithinPartitions(*order).select(F.spark_partition_id().alias("shard"), "*")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, group = -1, 0, None
        for batch in batches:
            blocks = []
            for shard, label, size in zip(*(batch.column(c).to_pylist() for c in ("shard", "label", "size")), strict=True):
                if (label, size) != group or rows == BLOCK_ROWS:
                    block, rows, group = block + 1, 0, (label, size)
                rows += 1
                blocks.append((shard << 32) + block)
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), *batch.columns[1:]], ["block", *batch.schema.names[1:]])

    return cut_lineage(ordered.mapInArrow(number, "block long, " + schema), "vector-blocks")


def _close_blocks(rows: DataFrame, reach: float) -> DataFrame:
    """Pairs ``a <= b`` of blocks whose bounding boxes come within ``reach``."""
    edge = [f(F.col("place")[i]).alias(f"{n}{i}") for i in range(DIMENSIONS) for n, f in (("low", F.min), ("high", F.max))]
    boxes = cut_lineage(rows.groupBy("block", "label", "size").agg(*edge), "vector-boxes")
    cell = lambda c, by: (F.floor(F.col(c) / reach) + by).cast("int")
    left = boxes.select("*", F.explode(F.sequence(cell("low0", 0), cell("high0", 0))).alias("cell")).alias("l")
    right = boxes.select("*", F.explode(F.sequence(cell("low0", -1), cell("high0", 1))).alias("cell")).alias("r")
    apart = sum((F.pow(F.greatest(F.lit(0.0), F.col(f"l.low{i}") - F.col(f"r.high{i}"), F.col(f"r.low{i}") - F.col(f"l.high{i}")), 2)
                 for i in range(DIMENSIONS)), F.lit(0.0))
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("label", "size", "cell")]
    near = left.join(right, [*same, apart <= reach * reach * (1 + 1e-9)])
    return near.select(F.least("l.block", "r.block").alias("a"), F.greatest("l.block", "r.block").alias("b")).distinct()


def _links(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, reach: float, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs with a cosine of ``threshold`` or more between two sequences in grid order."""
    todo = [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        gap = np.maximum(0, np.maximum(px[a:b].min(axis=0) - py[c:d].max(axis=0), py[c:d].min(axis=0) - px[a:b].max(axis=0)))
        if gap @ gap > reach * reach * (1 + 1e-9):
            continue
        if b - a <= LEAF_ROWS and d - c <= LEAF_ROWS:
            i, j = np.nonzero(x[a:b] @ y[c:d].T >= threshold)
            yield i + a, j + c
        elif b - a >= d - c:
            todo += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            todo += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def near_vectors(vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                 threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id`` of every row.

    Two vectors of equal label and length link when their cosine is at least ``threshold``, in double
    precision. Vectors that are null, empty, zero or hold null or non-finite numbers, and rows without
    a label, link with nothing and are their own component. Equal vectors are one node of the join and
    are counted by their number. Ids are read as long and taken as unique; rows without one take no part."""
    reach = float(np.sqrt(2 - 2 * threshold))
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").cast("string").alias("label"), vector.alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    known = rows.select("*", usable.alias("usable"), F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"))
    keys = ["label", "h1", "h2"]
    classes = cut_lineage(known.where("usable").groupBy(*keys).agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "distinct-vectors")
    placed = _blocks(classes.select("label", F.size("vector").alias("size"), "id", "copies", "vector"), reach)
    pairs = cut_lineage(_close_blocks(placed, reach), "close-blocks")
    sides = pairs.select("a", "b", F.explode(F.when(F.col("a") == F.col("b"), F.array("a")).otherwise(F.array("a", "b"))).alias("block"))
    work = placed.select("block", "id", "copies", "vector", "place", "cells").join(sides, "block")

    def compare(part: pa.Table) -> pa.Table:
        own = np.array(part.column("block").to_pylist()) == part.column("a")[0].as_py()
        order = sorted(range(part.num_rows), key=lambda k, c=part.column("cells").to_pylist(): c[k])
        order = np.array(order)
        left = order[own[order]]
        right = left if own.all() else order[~own[order]]
        ids, copies = part.column("id").to_numpy(), part.column("copies").to_numpy()
        unit, place = _units(part.column("vector").combine_chunks()), _matrix(part.column("place"))
        count, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for i, j in _links(unit[left], unit[right], place[left], place[right], reach, threshold):
            i, j = left[i], right[j]
            i, j = i[i != j], j[i != j]
            np.add.at(count, i, copies[j])
            if right is not left:
                np.add.at(count, j, copies[i])
            while len(i):
                apart = root[i] != root[j]
                i, j = i[apart], j[apart]
                if len(i):
                    root[root == root[j[0]]] = root[i[0]]
        linked = count > 0
        return pa.table({"a": ids[linked], "b": ids[root[linked]], "n": count[linked]})

    found = cut_lineage(work.groupBy("a", "b").applyInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    of_class = cut_lineage(classes.select(*keys, "id", "copies").join(counts, "id", "left").join(
        components(found.select("a", "b")).withColumnRenamed("node", "id"), "id", "left").select(
        *keys, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "vector-classes")
    linked = known.where("usable").select("id", *keys).join(of_class, keys).select("id", "n_links", "component_id")
    alone = known.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).withColumnRenamed("id", "vec_id")
