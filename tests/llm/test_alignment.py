"""Overlaps of two tokenizers against a direct computation over whole texts."""

import random
from collections import Counter

import pytest

from oddsboard.llm import alignment
from oddsboard.llm.queries import vocabulary
from tests.llm.test_texts import PIECES


def direct(texts, tokenizer_json, model):
    """Every pair of tokens compared, text by text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    one, two = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=model)
    one.encode_special_tokens = True
    alphabet, token = alignment.byte_alphabet(), {i: t for t, i in one.get_vocab().items()}
    piece = lambda i: bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        ranges = []
        for parts in ([bytes(alphabet[c] for c in token[i]) for i in a], [piece(i) for i in b]):
            ends = [sum(map(len, parts[:k])) for k in range(len(parts) + 1)]
            ranges.append(list(zip(ends, ends[1:], strict=False)))
            assert not text or b"".join(parts) == (" " + text).encode()
        links = [(a[i], b[j]) for i, (p, q) in enumerate(ranges[0]) for j, (u, v) in enumerate(ranges[1]) if max(p, u) < min(q, v)]
        last, groups = 0, []
        for cut in sorted({q for _, q in ranges[0]} & {q for _, q in ranges[1]}):
            groups.append("|".join(",".join(str(i) for i, (_, q) in zip(ids, own, strict=True) if last < q <= cut) for ids, own in zip((a, b), ranges, strict=True)))
            last = cut
        found.append((len(a), len(b), groups, links))
    n = Counter(pair for *_, links in found for pair in set(links))
    top = {a: max(k for (x, _), k in n.items() if x == a) for a, _ in n}
    return [(a, b, len(groups), len(links), sum(n[p] == top[p[0]] for p in links), sum(n[p] for p in links), ";".join(groups))
            for a, b, groups, links in found]


@pytest.mark.parametrize("frequent", [1 << 20, 50, 0])  # all pairs in the table, some, none
def test_overlaps_against_all_pairs(spark, frequent):
    pick = random.Random(4)
    stock = [*PIECES, "(x).", "end.", "word", "__", "_x", "a_b", "×,", "é,"]
    texts = ["".join(pick.choice(stock) for _ in range(pick.randint(0, 14))) for _ in range(250)] + [None, "", " ", "same text", "same text", "﷽ ﬁ", "word " * 40]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pair int")
    model = vocabulary("byte_bpe_50k.json").decode(), vocabulary("piece_bpe_32k.model")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(df, *model, frequent=frequent).collect()}
    assert got == dict(enumerate(direct(texts, *model)))
    assert alignment.align_tokenizers(df.limit(0), *model).count() == 0


def test_long_texts(spark):
    text = "word " * 20_000 + "x" * 70_000
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = alignment.align_tokenizers(df, vocabulary("byte_bpe_50k.json").decode(), vocabulary("piece_bpe_32k.model")).first()
    assert row.groups.count(";") + 1 == row.n_groups and row.n_links >= max(row.n_a, row.n_b) > 20_000
