"""Whole texts in Arrow batches: slices of bounded size and dictionary-coded words.

The text operators look at every word of every document. Splitting and dictionary-coding in
Arrow leaves each operator one Python step per distinct word of a slice instead of one per word."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 6 << 20


def worker_cache(name: str) -> dict:
    """A dict that lives as long as the Python worker, which Spark reuses from task to task."""
    holder = sys.modules.setdefault("_oddsboard_worker", types.ModuleType("_oddsboard_worker"))
    return holder.__dict__.setdefault(name, {})


class BoundedCache:
    """Results per word in two generations: when the young one is full it becomes the old one,
    so memory stays bounded and words in use survive. Long words are computed anew each time."""

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 150_000):
        self.compute, self.limit = compute, limit
        self.young: dict = {}
        self.old: dict = {}

    def get_all(self, words: list[str]) -> list:
        """The results of ``words``, computing those not held in one call."""
        young, old = self.young, self.old
        found = [young.get(w) or old.get(w) for w in words]
        missing = [i for i, v in enumerate(found) if v is None]
        if missing:
            results = self.compute([words[i] for i in missing])
            for i, v in zip(missing, results, strict=True):
                found[i] = v
                if len(words[i]) <= 64:
                    young[words[i]] = v
            if len(young) > self.limit:
                self.young, self.old = {}, young
        return found


def slices(batches: Iterator[pa.RecordBatch], text: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts in column ``text`` of a slice hold about ``limit`` bytes;
    a longer text makes a slice of its own and is never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
    pa.default_memory_pool().release_unused()  # the worker lives on


def filled(column: pa.Array) -> pa.Array:
    """Texts with null as the empty text."""
    return pc.fill_null(column, "")


def coded(words: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lists of words as (offset of each list, code of each word, distinct words)."""
    offsets = words.offsets.to_numpy()
    found = words.flatten().dictionary_encode()
    return offsets - offsets[0], found.indices.to_numpy(), found.dictionary


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (rows) within each list; 0 for empty lists."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=values.dtype)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0)
    return out
