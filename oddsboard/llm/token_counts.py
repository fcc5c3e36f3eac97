"""Token counts without encoding every word anew, and without shuffling words.

Lookup has two tiers. The lengths of frequent words, found in a sample of the texts, travel to every
task as one small table; every other word is encoded where it occurs, and its length stays in a bounded cache
of the Python worker."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsboard.llm.batches import BoundedCache, filled, slices, sums, worker_cache
from oddsboard.llm.pretokens import byte_level_pieces

SPECIAL = "<|endoftext|>"


def lengths(tokenizer_json: str, words: list[str]) -> list[int]:
    """Tokens of each word, encoded by the tokenizers library; its defaults hold for special strings."""
    from tokenizers import Tokenizer

    held = worker_cache("length tokenizers")
    key = zlib.crc32(tokenizer_json.encode())
    if key not in held:
        held[key] = Tokenizer.from_str(tokenizer_json)
    return [len(e) for e in held[key].encode_batch(words, add_special_tokens=False)]


def frequent_words(docs: DataFrame, text_column: str = "text", keep: int = 30_000, sample: int = 4_000) -> list[str]:
    """The ``keep`` most frequent pieces of about ``sample`` texts drawn evenly from ``docs``.

    They only decide which lengths are looked up and which are encoded, never a count, so a sample will
    do: it bounds what reaches Spark's driver, and no word is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            distinct = pc.split_pattern(pc.replace_substring(filled(part.column(0)), "\n", " "), " ").flatten().dictionary_encode()
            n = np.bincount(distinct.indices.to_numpy(), minlength=len(distinct.dictionary))
            top = np.argsort(-n, kind="stable")[:keep // 4]
            yield pa.RecordBatch.from_arrays([distinct.dictionary.take(pa.array(top)), pa.array(n[top])], ["word", "n"])

    share = sample / max(docs.count(), 1)
    drawn = docs.select(text_column) if share >= 1 else docs.select(text_column).sample(share, seed=1)
    total: Counter[str] = Counter()
    for word, n in drawn.mapInArrow(count, "word string, n long").where("length(word) between 1 and 64").collect():
        total[word] += n
    return [w for w, _ in total.most_common(keep)]


def count_tokens(docs: DataFrame, tokenizer_json: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, n_bytes`` (UTF-8) and ``n_tokens`` of every row under a byte-level tokenizer.
    Null and empty texts have no bytes and no tokens; repeated rows are counted each."""
    common = [" " + w for w in frequent_words(docs, text_column)]
    table = dict(zip(common, lengths(tokenizer_json, common), strict=True)) if common else {}
    kind = docs.schema[id_column].dataType.simpleString()
    key = ("lengths", zlib.crc32(tokenizer_json.encode()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = worker_cache("lengths").setdefault(key, BoundedCache(lambda w: lengths(tokenizer_json, w)))
        for part in slices(batches, 1):
            texts = filled(part.column(1))
            starts, codes, words = byte_level_pieces(texts, SPECIAL)
            sizes = np.array([table.get(w, -1) for w in words], dtype=np.int64)
            missing = np.flatnonzero(sizes < 0)
            sizes[missing] = rest.get_all([words[i] for i in missing])
            yield pa.RecordBatch.from_arrays([part.column(0), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(sums(sizes[codes], starts))],
                                             [id_column, "n_bytes", "n_tokens"])

    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, n_bytes long, n_tokens long")
