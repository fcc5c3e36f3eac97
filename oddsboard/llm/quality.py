"""Quality classifier: Gaussian-kernel ridge regression over document statistics.

Random Fourier features turn the Gaussian kernel into plain inner products, so the fit needs
only sums over rows: each partition adds up its part of the normal equations. Isotonic
regression on rows kept out of the fit turns ridge scores into probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.llm.batches import coded, filled, slices
from oddsboard.session import cut_lineage

#: Byte classes whose shares describe a text.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'\"()-",
           b"!?", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))]
N_STATISTICS = len(CLASSES) + 5


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: byte-class shares, size, word length, lines, and how much repeats."""
    texts = filled(texts)
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    data = np.frombuffer(b"".join(pc.cast(texts, pa.binary()).to_pylist()), dtype=np.uint8)
    seen = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True)])
    size = np.maximum(seen.sum(axis=1), 1)
    shares = [seen[:, list(members)].sum(axis=1) / size for members in CLASSES]
    starts, codes, distinct = coded(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "))
    counts = np.diff(starts)
    n_words = np.maximum(counts, 1)
    n_own, n_pairs = np.zeros(len(texts)), np.zeros(len(texts))
    words = np.repeat(np.arange(len(texts), dtype=np.int64), counts) * len(distinct) + codes
    follow = words[1:] * len(distinct) + codes[:-1]  # a pair across two texts adds one at most
    for found, size_of_row, out in ((words, len(distinct), n_own), (follow, len(distinct) ** 2, n_pairs)):
        found = np.sort(found)
        fresh = found[np.r_[True, found[1:] != found[:-1]][:len(found)]]
        out += np.bincount(fresh // size_of_row, minlength=len(texts))
    lines = shares[4] * size + 1
    return np.column_stack([*shares, np.log1p(size), np.minimum(size / n_words, 50), np.log1p(size / lines),
                            n_own / np.maximum(n_words, 1) ** 0.8, n_pairs / n_words]).astype(np.float64)


@dataclass
class QualityModel:
    """Scaling, random frequencies, ridge weights and calibration steps of a fitted classifier."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, texts: pa.Array) -> np.ndarray:
        return np.interp(self.raw(statistics(texts)), self.steps, self.levels)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing least-squares fit of ``y`` on ``x`` by pooling adjacent violators."""
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []  # mean, weight, first x, last x
    for a, b in zip(x[order], y[order], strict=True):
        pools.append([b, 1, a, a])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            m, w, _, last = pools.pop()
            p = pools[-1]
            pools[-1] = [(p[0] * p[1] + m * w) / (p[1] + w), p[1] + w, p[2], last]
    ends = np.array([[p[2], p[0], p[3], p[0]] for p in pools]).reshape(-1, 2)
    return ends[:, 0], ends[:, 1]


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", max_rows: int = 20_000, n_features: int = 256, ridge: float = 1e-3,
                seed: int = 7) -> QualityModel:
    """Fits the classifier on labelled texts.

    About ``max_rows`` labelled rows, spread by a hash of the id, take part; that bound keeps the
    fit the same size for any corpus. Rows without a label or text count as no evidence and are
    left out; a row repeated in ``labels`` counts as often as it occurs. With no labelled row at
    all the model scores every text 0.5."""
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("y"))
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(chosen), "id").select("text", "y", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0).alias("aside"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            yield pa.RecordBatch.from_arrays([pa.array(list(statistics(part.column(0))), pa.list_(pa.float64())), part.column(1),
                                              part.column(2)], ["stats", "y", "aside"])

    measured = cut_lineage(rows.mapInArrow(measure, "stats array<double>, y double, aside boolean"), "quality-sample")
    moments = measured.agg(*[f(F.col("stats")[i]).alias(f"{name}{i}") for i in range(N_STATISTICS)
                             for name, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    mean = np.array([moments[f"m{i}"] or 0.0 for i in range(N_STATISTICS)])
    spread = np.array([moments[f"s{i}"] or 0.0 for i in range(N_STATISTICS)])
    draw = np.random.default_rng(seed)
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0),
                         draw.normal(size=(N_STATISTICS, n_features)) / np.sqrt(N_STATISTICS),
                         draw.uniform(0, 2 * np.pi, n_features))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features + 1, n_features + 2))
        for b in batches:
            if b.num_rows:
                z = model.features(np.array(b.column(0).to_pylist()))
                total += z.T @ np.column_stack([z, b.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

    parts = measured.where(~F.col("aside")).select("stats", "y").coalesce(16).mapInArrow(add_up, "part binary").collect()
    total = sum((np.frombuffer(bytes(p.part)).reshape(n_features + 1, -1) for p in parts), np.zeros((n_features + 1, n_features + 2)))
    rows_in = max(total[-1, -2], 1.0)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * rows_in / n_features * np.eye(n_features + 1), total[:, -1])
    held = measured.where("aside").select("stats", "y").toPandas()
    if len(held):
        model.steps, model.levels = isotonic(model.raw(np.stack(held.stats)), held.y.to_numpy())
    else:
        model.steps, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0]) if total[-1, -2] else np.array([0.5, 0.5])
    return model


def score_quality(docs: DataFrame, model: QualityModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score`` (0 to 1, higher is better) of every row; null and empty texts
    are scored like any text of size zero, repeated rows give repeated results."""
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(part.column(1)))], [id_column, "score"])

    return docs.select(id_column, text_column).mapInArrow(score, f"`{id_column}` {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, *, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores ``threshold`` or more."""
    at = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, at):
            yield part.filter(pa.array(model.score(part.column(at)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def fold(id_column: str, folds: int) -> Column:
    """A stable fold number of a row from its id's decimal text."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))
