"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary. A word's
probability in a language is the sum, over all ways to cut it into pieces, of the product of the
piece probabilities; a forward pass adds them up. Texts are scored by the words they hold."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsboard.llm.batches import BoundedCache, coded, filled, slices, worker_cache
from oddsboard.session import cut_lineage

START = "▁"  # marks the beginning of a word, in the vocabulary too
UNSEEN = 1e-9  # probability of a single character that is no piece
_BASE = np.uint64(0x100000001B3)


def vocabulary_pieces(model: bytes) -> list[str]:
    """The lower-case pieces of letters in a SentencePiece model."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = (pieces.id_to_piece(i) for i in range(pieces.get_piece_size()))
    return sorted({p for p in names if (p == START or p.lstrip(START).isalpha()) and p == p.lower() and START not in p[1:]})


def letter_words(texts: pa.Array) -> pa.Array:
    """Lists of lower-case runs of letters, each with the start mark; one bare mark for a text without letters."""
    spaced = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(filled(texts)), r"[^\pL\pM]+", " "), " ")
    return pc.split_pattern(pc.replace_substring(pc.binary_join_element_wise("", spaced, START), " ", " " + START), " ")


@dataclass
class LanguageModel:
    """Piece probabilities (rows) per language (columns)."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray
    longest: int = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)
        hashes = np.array([self._hash(p) for p in self.pieces], dtype=np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    @staticmethod
    def _hash(piece: str) -> int:
        out = 0
        for c in piece:
            out = (out * int(_BASE) + ord(c) + 1) % (1 << 64)
        return out

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (rows) in each language (columns).

        All words advance one character at a time; the last ``longest`` forward values of each are
        held and rescaled, so long words neither underflow nor take more memory."""
        out = np.zeros((len(words), len(self.languages)))
        sizes = np.array([len(w) for w in words])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        begins = np.r_[0, np.cumsum([len(w) for w in words])][:-1][order]
        keep = self.longest
        ahead = np.zeros((keep, len(words), len(self.languages)))
        ahead[0] = 1.0
        prefix = np.zeros((keep, len(words)), dtype=np.uint64)
        powers = [np.uint64(pow(int(_BASE), k, 1 << 64)) for k in range(keep + 1)]
        for i in range(1, int(sizes[0]) + 1 if len(sizes) else 1):
            n = int(np.searchsorted(-sizes, -i, side="right"))  # words with at least i characters
            here = prefix[(i - 1) % keep, :n] * _BASE + letters[begins[:n] + i - 1] + np.uint64(1)
            total = np.zeros((n, len(self.languages)))
            for k in range(1, min(i, keep) + 1):
                piece = here - prefix[(i - k) % keep, :n] * powers[k]
                at = np.minimum(np.searchsorted(self.hashes, piece), len(self.hashes) - 1)
                known = np.flatnonzero(self.hashes[at] == piece)
                total[known] += ahead[(i - k) % keep, known] * self.chances[self.order[at[known]]]
                if k == 1:
                    other = np.flatnonzero(self.hashes[at] != piece)
                    total[other] += ahead[(i - 1) % keep, other] * UNSEEN
            scale = total.max(axis=1, keepdims=True)
            ahead[:, :n] /= scale
            ahead[i % keep, :n], prefix[i % keep, :n] = total / scale, here
            out[order[:n]] += np.log(scale)
            done = n - int(np.searchsorted(-sizes[:n], -i, side="left"))
            if done:
                out[order[n - done:n]] += np.log(np.maximum(ahead[i % keep, n - done:n], 1e-300))
        return out


def _expected(word: str, chance: dict[str, float], longest: int) -> dict[str, float]:
    """Expected number of times each piece occurs in the segmentations of a word."""
    n = len(word)
    before, after = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    cuts = [(i, j, p) for i in range(n) for j in range(i + 1, min(n, i + longest) + 1)
            if (p := chance.get(word[i:j], UNSEEN if j == i + 1 else 0.0))]
    for i, j, p in cuts:
        before[j] += before[i] * p
    for i, j, p in reversed(cuts):
        after[i] += after[j] * p
    out: dict[str, float] = defaultdict(float)
    if before[n] > 0:
        for i, j, p in cuts:
            out[word[i:j]] += before[i] * p * after[j] / before[n]
    return out


def fit_languages(docs: DataFrame, pieces: list[str], *, text_column: str = "text", language_column: str = "lang",
                  id_column: str = "doc_id", texts_per_language: int = 500, rounds: int = 2, longest_word: int = 40) -> LanguageModel:
    """Learns piece probabilities by expectation-maximisation over labelled texts.

    About ``texts_per_language`` texts of each language, spread by a hash of the id, take part; that
    bound keeps the fit the same size for any corpus. Words above ``longest_word`` characters say
    little about a language and are left out of the fit. Rows without text or language do not count."""
    known = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"), F.xxhash64(id_column).alias("spot")).where(
        "text is not null and lang is not null")
    amounts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(amounts)
    if not languages:
        return LanguageModel([], pieces, np.ones((len(pieces), 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / amounts[k]))])
    chosen = known.where(F.pmod("spot", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            starts, codes, distinct = coded(letter_words(part.column(0)))
            names, at = np.unique(np.array(part.column(1).to_pylist(), dtype=object), return_inverse=True)
            keys, n = np.unique(np.repeat(at, np.diff(starts)) * len(distinct) + codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names[keys // len(distinct)]), distinct.take(pa.array(keys % len(distinct))), pa.array(n)],
                                             ["lang", "word", "n"])

    words = cut_lineage(chosen.select("text", "lang").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n")).where(F.length("word").between(2, longest_word)), "language-words")
    index = {p: i for i, p in enumerate(pieces)}
    longest = max(map(len, pieces))
    chances = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(rounds):
        tables = {k: dict(zip(pieces, chances[:, i].tolist(), strict=True)) for i, k in enumerate(languages)}

        def expect(batches: Iterator[pa.RecordBatch], tables: dict = tables) -> Iterator[pa.RecordBatch]:
            total: dict[tuple[str, str], float] = defaultdict(float)
            for b in batches:
                for lang, word, n in zip(*(c.to_pylist() for c in b.columns), strict=True):
                    for piece, share in _expected(word, tables[lang], longest).items():
                        total[lang, piece] += share * n
            yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in total], pa.string()) for i in (0, 1)] + [pa.array(list(total.values()), pa.float64())],
                                             ["lang", "piece", "n"])

        counts = np.full_like(chances, 0.01)
        for r in words.mapInArrow(expect, "lang string, piece string, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect():
            if r.piece in index:
                counts[index[r.piece], languages.index(r.lang)] += r.n
        chances = counts / counts.sum(axis=0)
    return LanguageModel(languages, pieces, chances)


def identify(docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, lang_pred, score`` of every row: the likeliest language and its probability among
    those of the model. Null texts, texts without a letter, and every text under a model without
    languages give ``und`` and 0. Equal likelihoods give the first language in order of name."""
    kind = docs.schema[id_column].dataType.simpleString()
    key = zlib.crc32(repr((model.languages, model.pieces)).encode() + model.chances.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = worker_cache("word scores")
        if key not in held:  # a worker keeps the scores of one model
            held.clear()
            held[key] = BoundedCache(lambda words: [row.tobytes() for row in model.word_scores(words)])
        for part in slices(batches, 1):
            starts, codes, distinct = coded(letter_words(part.column(1)))
            some = pc.match_substring_regex(filled(part.column(1)), r"\pL").to_numpy(zero_copy_only=False)
            if model.languages:
                each = np.frombuffer(b"".join(held[key].get_all(distinct.to_pylist()))).reshape(-1, len(model.languages))
                total = np.stack([np.bincount(np.repeat(np.arange(part.num_rows), np.diff(starts)), each[codes, k], part.num_rows)
                                  for k in range(each.shape[1])], axis=1)
                best = total.argmax(axis=1)
                score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            else:
                best, score, some = np.zeros(part.num_rows, int), np.zeros(part.num_rows), np.zeros(part.num_rows, bool)
            names = np.array([*model.languages, "und"], dtype=object)[np.where(some, best, len(model.languages))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(np.where(some, score, 0.0))],
                                             [id_column, "lang_pred", "score"])

    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, lang_pred string, score double")
