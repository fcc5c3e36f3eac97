"""How the tokens of two tokenizers overlap in the same texts.

One tokenizer is byte-level, the other a sentencepiece model. Texts are cut where no token of either
crosses, mostly into words, and each distinct piece is aligned once. Character offsets and sentencepiece
spans give the coarse places of the tokens; where several tokens share a character, the bytes that each
of them stands for settle where it ends.

The aligned texts are written packed, so that they are tokenized only once: first to count, over the
whole corpus, how many documents hold each pair of overlapping tokens, then to report every document. The
counts of frequent pairs travel to every task as one table of bounded size; documents with rarer pairs
are joined with the counts of those."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsboard.llm.batches import BoundedCache, filled, slices, sums, worker_cache
from oddsboard.session import cut_lineage

BLANK = "▁"  # how sentencepiece writes a blank
FREQUENT = 1 << 20
NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_SIMPLE = re.compile(r" ?\S+")
_JOINED = 2_000  # pieces encoded in one call
_SLICE_BYTES = 3 << 20  # of text aligned at once; token ids take several times the room of their text

_LETTER, _SIGN, _WHITE, _WIDE = 1, 2, 3, 4
#: Kind of each byte of a text: ASCII letter or digit, visible sign, white space or control, part of a wider character.
_KIND = np.array([_WHITE if b <= 32 or b == 127 else _WIDE if b > 127 else _LETTER if chr(b).isalnum() else _SIGN for b in range(256)], dtype=np.uint8)


def byte_alphabet() -> dict[str, int]:
    """The printable character with which byte-level vocabularies write each byte: itself where it is
    visible, else the next free one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def token_ends(spans: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends. ``spans`` are the characters from and up to which each reaches, and
    ``places`` the byte at which each character begins. Where the next token begins no earlier than this one
    ends, that is exact; tokens that share a character end after their own decoded bytes (``sizes``)."""
    ends = places[spans[:, 1]]
    shared = np.r_[spans[1:, 0] < spans[:-1, 1], False] | (np.diff(ends, prepend=0) <= 0)
    return np.where(shared, np.cumsum(sizes), ends)


def overlaps(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of overlapping tokens and where its overlap ends. A pair is the first id times 2^32 plus
    the second; its lowest two bits tell whether the first and the second token end there."""
    stops = np.union1d(a_ends, b_ends)
    i, j = np.searchsorted(a_ends, stops), np.searchsorted(b_ends, stops)
    return ((a[i] << 32 | b[j]) << 2) + 2 * (a_ends[i] == stops) + (b_ends[j] == stops), stops


class Aligner:
    """Aligns pieces of text under both tokenizers; built once in a Python worker."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(tokenizer_json)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        alphabet = byte_alphabet()
        self.first_bytes = [b""] * (1 + max(self.first.get_vocab().values()))
        for token, i in self.first.get_vocab().items():
            self.first_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        self.second = model = SentencePieceProcessor(model_proto=piece_model)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.sizes = [np.array(list(map(len, x)), dtype=np.int64) for x in (self.first_bytes, self.second_bytes)]
        plain = [p for i, p in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        crossing = re.compile(rf"[^{BLANK}]{BLANK}|\n|[A-Za-z0-9À-ÿ][!-/:-@\[-`{{-~]")
        #: No token goes on over a blank, a line end, or from a letter to a sign, so texts may be cut there.
        self.divisible = model.is_byte(model.piece_to_id("<0x0A>")) and not any(map(crossing.search, plain))
        self.cache = BoundedCache(self.align, 120_000)

    def _links(self, text: str, bounds: list[int]) -> list[bytes] | None:
        """The links within ``text``, which begins with a blank, between each two bounds; None if the tokens
        don't give back its bytes."""
        raw = text.encode()
        one, two = self.first.encode(text, add_special_tokens=False), self.second.encode(text[1:], return_type="offset_mapping")
        a, b = np.array(one.ids, dtype=np.int64), np.array(two["ids"], dtype=np.int64)
        if b"".join([self.first_bytes[i] for i in one.ids]) != raw or b"".join([self.second_bytes[i] for i in two["ids"]]) != raw:
            return None
        places = np.arange(len(raw) + 1) if len(raw) == len(text) else np.cumsum([0, *[len(c.encode()) for c in text]])
        a_ends = token_ends(np.array(one.offsets), places, self.sizes[0][a])
        b_ends = token_ends(np.array(two["offsets"]) + 1, places, self.sizes[1][b])
        links, stops = overlaps(a, b, a_ends, b_ends)
        edges = (np.searchsorted(stops, bounds, side="right") * 8).tolist()
        data = links.tobytes()
        return [data[s:e] for s, e in zip(edges, edges[1:], strict=False)]

    def align(self, pieces: list[str]) -> list[bytes]:
        """The links within each piece, as 64-bit integers; none for a piece that a tokenizer changes. Simple
        pieces are encoded many at a time, on lines of their own."""
        out = [b""] * len(pieces)
        simple = [k for k, p in enumerate(pieces) if self.divisible and _SIMPLE.fullmatch(p)]
        single = sorted({*range(len(pieces))}.difference(simple))
        for at in range(0, len(simple), _JOINED):
            own = simple[at:at + _JOINED]
            sizes = np.array([len(pieces[k].encode()) for k in own])
            stops = 1 + np.cumsum(sizes + 1)
            found = self._links(" \n" + "\n".join([pieces[k] for k in own]), np.stack([stops - sizes, stops], axis=1).reshape(-1).tolist())
            if found is None:
                single += own
            else:
                for k, links in zip(own, found[::2], strict=True):
                    out[k] = links
        for k in single:
            piece = pieces[k]
            # What stands before the piece keeps apart from it: white space from a letter, all else from a line end.
            before = "" if piece[0] == " " < piece else " a" if piece[0].isspace() else " \n"
            out[k] = (self._links(before + piece, [len(before), len((before + piece).encode())]) or [b""])[0]
        return out


def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    held = worker_cache("aligners")
    key = (zlib.crc32(tokenizer_json.encode()), zlib.crc32(piece_model))
    if key not in held:
        held[key] = Aligner(tokenizer_json, piece_model)
    return held[key]


def pieces(texts: pa.Array, divisible: bool) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Offsets, codes and distinct pieces of the texts, each after a blank; empty texts have none.

    Texts are cut before a blank or line end that follows a visible character, after a single line end, and
    before a sign that follows a letter or digit."""
    texts = filled(texts)
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")).cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    cut = np.zeros(len(data) + 1, dtype=bool)
    if divisible and len(data) > 2:
        kind = _KIND[data]
        letter, blank, line = kind == _LETTER, data == 32, data == 10
        # À to ÿ but for the two signs among them
        letter[1:] |= (data[:-1] == 0xC3) & (kind[1:] == _WIDE) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        visible = letter | (kind == _SIGN)
        cut[1:-1] = visible[:-1] & (blank | line)[1:] | letter[:-1] & (kind == _SIGN)[1:]
        cut[2:-1] |= visible[:-2] & line[1:-1] & visible[2:]
    cut[ends] = True
    places = np.flatnonzero(cut)
    found = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()
    return np.searchsorted(places, ends), found.indices.to_numpy(), found.dictionary.cast(pa.large_string()).to_pylist()


def _pack(*arrays: np.ndarray) -> bytes:
    sizes = np.array([len(arrays), *map(len, arrays)], dtype="<i8")
    return zstandard.compress(sizes.tobytes() + b"".join(x.astype("<i8").tobytes() if x.dtype.itemsize == 8 else x.astype("<i4").tobytes() + b"\0" * (len(x) % 2 * 4)
                                                         for x in arrays), 3)


class _Aligned:
    """A slice of aligned texts: where each begins among the codes, the code of each piece, and the links of each code."""

    def __init__(self, starts: np.ndarray, codes: np.ndarray, sizes: np.ndarray, links: np.ndarray):
        self.starts, self.codes, self.sizes, self.links = starts, codes, sizes, links
        self.edges = np.r_[0, np.cumsum(sizes)]
        self.whole = sums((sizes == 0).astype(np.int64)[codes], starts) == 0
        self.document = np.repeat(np.arange(len(starts) - 1), np.diff(starts))

    def spread(self, codes: np.ndarray) -> np.ndarray:
        """Indices of the links of all ``codes``."""
        count = self.sizes[codes]
        stops = np.cumsum(count)
        return np.repeat(self.edges[codes] - stops + count, count) + np.arange(stops[-1] if len(stops) else 0)

    def pack(self) -> bytes:
        return _pack(self.starts.astype(np.int32), self.codes.astype(np.int32), self.sizes.astype(np.int32), self.links)

    @classmethod
    def unpack(cls, packed: bytes) -> _Aligned:
        raw = zstandard.decompress(packed)
        n, at, out = np.frombuffer(raw, "<i8", 5)[1:].tolist(), 40, []
        for size in n[:3]:
            out.append(np.frombuffer(raw, "<i4", size, at).astype(np.int64))
            at += 4 * (size + size % 2)
        return cls(*out, np.frombuffer(raw, "<i8", n[3], at))


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n``: in how many documents the two ids of a pair overlap. Each task adds up its own documents."""
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [none]
        for batch in batches:
            for packed in batch.column(0):
                own = _Aligned.unpack(packed.as_py())
                distinct, place = np.unique(own.links >> 2, return_inverse=True)
                kept, n = own.whole[own.document], max(len(own.sizes), 1)
                document, code = np.divmod(np.unique(own.document[kept] * n + own.codes[kept]), n)
                n = max(len(distinct), 1)
                once = np.unique(np.repeat(document, own.sizes[code]) * n + place[own.spread(code)])
                held.append((distinct, np.bincount(once % n, minlength=len(distinct))))
                if sum(len(p) for p, _ in held) > 2 * FREQUENT:
                    held = [_merged(held)]
                    if len(held[0][0]) > FREQUENT:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, held[0])), ["pair", "n"])
                        held = [none]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, _merged(held))), ["pair", "n"])

    return aligned.select("aligned").mapInArrow(count, "pair long, n long").where("n > 0").groupBy("pair").agg(F.sum("n").alias("n"))


def _written(own: _Aligned, names: dict[str, list[str]]) -> list[str]:
    """The groups of each distinct piece as text: ids of the first tokenizer, then of the second."""
    piece = np.repeat(np.arange(len(own.sizes)), own.sizes)
    group = np.r_[0, np.cumsum(own.links & 3 == 3)[:-1]] if len(own.links) else piece
    first, second = np.flatnonzero(own.links & 2), np.flatnonzero(own.links & 1)
    at, side = np.r_[first, second], np.repeat([0, 1], [len(first), len(second)])
    token = np.r_[own.links[first] >> 34, own.links[second] >> 2 & 0xFFFFFFFF]
    order = np.argsort(2 * group[at] + side, kind="stable")
    token, side, group, at = token[order].tolist(), side[order], group[at][order], piece[at[order]]
    new, turn = np.diff(group, prepend=-1) > 0, np.diff(side, prepend=0) > 0
    head = np.diff(at, prepend=-1) > 0
    kind = np.where(head, 0, np.where(new, 1, np.where(turn, 2, 3))).tolist()
    parts = [names[k][t] for k, t in zip(kind, token, strict=True)]
    edges = np.searchsorted(at, np.arange(len(own.sizes) + 1)).tolist()
    return ["".join(parts[s:e]) for s, e in zip(edges, edges[1:], strict=False)]


def align_tokenizers(docs: DataFrame, tokenizer_json: str, piece_model: bytes, *, id_column: str = "doc_id", text_column: str = "text",
                     frequent: int = FREQUENT) -> DataFrame:
    """How the tokens of each text overlap: ``doc_id, n_a, n_b`` (tokens of the byte-level and of the
    sentencepiece tokenizer), ``n_groups`` (stretches between places where both end a token), ``n_links``
    (overlapping tokens), ``n_best`` (links whose pair of ids is found in as many documents as any of its
    first id), ``count_sum`` (those numbers of documents, summed over the links) and ``groups``, the ids of
    each stretch as ``a1,a2|b1;a3|b2``.

    Both read the text after a blank. Null and empty texts, and texts that either of them changes, have no
    tokens: numbers 0 and no groups. Repeated rows are each aligned and counted; ids are read as long.
    ``frequent`` bounds the table of pairs that travels to every task and doesn't change results."""
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, piece_model)
        for part in slices(batches, 1, _SLICE_BYTES):
            starts, codes, distinct = pieces(part.column(1), aligner.divisible)
            found = aligner.cache.get_all(distinct)
            links = np.frombuffer(b"".join(found), dtype="<i8")
            own = _Aligned(starts, codes, np.array([len(f) // 8 for f in found], dtype=np.int64), links)
            yield pa.RecordBatch.from_arrays([pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([own.pack()], pa.binary())], ["ids", "aligned"])

    aligned = cut_lineage(texts.mapInArrow(align, "ids array<long>, aligned binary"), "aligned-texts")
    counts = cut_lineage(pair_counts(aligned), "pair-counts")
    first = F.shiftright("pair", 32).cast("int")
    best = counts.groupBy(first.alias("a")).agg(F.max("n").alias("best")).toPandas()  # a row for each id of the vocabulary at most
    most = np.zeros(1 + max(best.a, default=0), dtype=np.int64)
    most[best.a] = best.best
    least = _least_frequent(counts, frequent)
    table = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    pairs, n = np.r_[table["pair"].to_numpy(np.int64), 2**62], np.r_[table["n"].to_numpy(np.int64), 0]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = worker_cache("token names")
        top = 1 + (max(len(most), int((pairs[:-1] & 0xFFFFFFFF).max(initial=0)) + 1, 1 << 16))
        if len(names.get(0, ())) < top:
            names.update({k: [sign + str(i) for i in range(top)] for k, sign in enumerate(("", ";", "|", ","))})
        for batch in batches:
            for ids, packed in zip(*batch.columns, strict=True):
                own = _Aligned.unpack(packed.as_py())
                pair = own.links >> 2
                place = np.searchsorted(pairs, pair)
                known = pairs[place] == pair
                count = np.where(known, n[place], 0)
                each = np.stack([own.links >> 1 & 1, own.links & 1, own.links & 3 == 3, np.ones_like(pair), known & (count == most[pair >> 32]), count], axis=1)
                numbers = sums(sums(each.astype(np.int64), own.edges)[own.codes], own.starts) * own.whole[:, None]
                written = _written(own, names)
                text = [";".join([written[c] for c in own.codes[a:b].tolist()]) if w else ""
                        for a, b, w in zip(own.starts.tolist(), own.starts[1:].tolist(), own.whole.tolist(), strict=False)]
                rare = [[] for _ in text]
                scarce = (sums((~known).astype(np.int64), own.edges) > 0)[own.codes] & own.whole[own.document]
                if scarce.any():
                    link, document = own.spread(own.codes[scarce]), np.repeat(own.document[scarce], own.sizes[own.codes[scarce]])
                    for d, p in zip(document[~known[link]].tolist(), pair[link[~known[link]]].tolist(), strict=True):
                        rare[d].append(p)
                yield pa.RecordBatch.from_arrays([ids.values, *map(pa.array, numbers.T), pa.array(text, pa.string()), pa.array(rare, pa.list_(pa.int64()))],
                                                 ["doc_id", *NUMBERS, "groups", "rare"])

    found = aligned.mapInArrow(report, f"doc_id long, {', '.join(f'{c} long' for c in NUMBERS)}, groups string, rare array<long>")
    others = counts.where(F.col("n") < least)
    if others.isEmpty():
        return found.drop("rare")
    found = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    top = F.broadcast(spark.createDataFrame(best, "a int, best long"))
    others = others.withColumn("a", first).join(top, "a").select("pair", "n", (F.col("n") == F.col("best")).cast("long").alias("top"))
    held = found.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
    more = held.join(others, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("top")).alias("top"), F.sum(F.col("times") * F.col("n")).alias("n"))
    total = lambda c, part: (F.col(c) + F.coalesce(part, F.lit(0))).alias(c)
    return found.join(more, "row", "left").select("doc_id", *NUMBERS[:4], total("n_best", "top"), total("count_sum", "n"), "groups")


def _least_frequent(counts: DataFrame, most: int) -> int:
    """The least power of two such that at most ``most`` pairs are counted that often."""
    sizes = {r.power: r["count"] for r in counts.groupBy(F.length(F.bin("n")).alias("power")).count().collect()}
    total, least = 0, 63
    while least > 1 and total + sizes.get(least - 1, 0) <= most:
        least -= 1
        total += sizes.get(least, 0)
    return 1 << (least - 1)
