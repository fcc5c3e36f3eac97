"""Text operators against direct computations on small made-up rows, odd ones included."""

import os
import random

import pyarrow as pa
import numpy as np
import pytest
from pyspark.sql import functions as F

from oddsboard.llm import byte_pairs, decontamination, languages, lines, personal_data, quality, simhash, token_counts, token_store
from oddsboard.llm.pretokens import byte_level_pieces, word_level_pieces
from oddsboard.llm.queries import encoded_and_decoded_documents, vocabulary
from oddsboard.session import shared_dir

PIECES = ["it's", "we'll", "a", "The", "foo", "Été", "É", "İ", "é", "²", "23", ",", "...", "!!", "'", "''s", "--'s", "\x00", "\x1c", "\xa0", " ", " ",
          "  ", "\n", "\n\n", "\r\n", "\t", "漢字", "ΣΑΣ", "😀", "<|endoftext|>", "<|startoftext|>"]


def odd_texts(n=300, seed=3):
    pick = random.Random(seed)
    return ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, 14))) for _ in range(n)] + [None, "", "same text", "same text", "x" * 70_000, "word " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with columns whose names the operators use themselves."""
    rows = [(i, t, "x", None, 1) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, lines int, key int")


def test_pieces_are_encoded_like_whole_texts():
    from tokenizers import Tokenizer
    for name, cut in (("byte_bpe_50k.json", lambda t: byte_level_pieces(t, "<|endoftext|>")), ("word_bpe_49k.json", word_level_pieces)):
        tokenizer = Tokenizer.from_str(vocabulary(name).decode())
        encode = lambda t, tokenizer=tokenizer: tokenizer.encode(t, add_special_tokens=False).ids
        texts = odd_texts(3000, 4)
        starts, codes, words = cut(pa.array(texts))
        ids = [encode(w) for w in words]
        assert all([i for c in codes[a:b] for i in ids[c]] == encode(t or "") for t, a, b in zip(texts, starts, starts[1:], strict=False))


def test_token_counts_and_store(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    model = vocabulary("byte_bpe_50k.json").decode()
    counter = Tokenizer.from_str(model)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model).collect()}
    assert got == {i: (len(t.encode()), len(counter.encode(t, add_special_tokens=False))) for i, t in texts.items()}
    model = vocabulary("word_bpe_49k.json").decode()
    encoder, path, start = Tokenizer.from_str(model), str(tmp_path / "store"), 0
    token_store.write_store(docs, path, model, end_id=1)
    stored = {r.doc_id: (r.start, bytes(r.ids)) for r in token_store.read_store(spark, path).collect()}
    for i, t in sorted(texts.items()):
        ids = [*encoder.encode(t, add_special_tokens=False).ids, 1]
        assert stored[i] == (start, b"".join(x.to_bytes(4, "little") for x in ids))
        start += len(ids)
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in token_store.read_store(spark, path, [5, 17]).collect()} == {i: stored[i] for i in (5, 17)}


def test_byte_pairs_round_trip(docs):
    import tiktoken
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in byte_pairs.decode_documents(byte_pairs.encode_documents(docs, ranks), ranks).collect():
        assert r.ids == whole.encode_ordinary(texts[r.doc_id]) and bytes(r.data).decode() == texts[r.doc_id]


def test_round_trip_stores_only_word_lists(spark, docs, tmp_path):
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    assert encoded_and_decoded_documents(spark, str(tmp_path)).where("decoded_sha256 is not null").count() == docs.count()
    added = [name for name in set(os.listdir(folder)) - before if name.count("-") < 4]  # Spark keeps a folder of its own there
    assert len(added) == 1 and added[0].startswith("word-lists-")


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) - len(short) == 1 and any(long_[:k] + long_[k + 1:] == short for k in range(len(long_)))


def one_word(a, b, min_words=8):
    a, b = sorted((a.split(" "), b.split(" ")), key=len)
    same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) >= min_words and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_repeated_lines_against_all_pairs(spark):
    pick = random.Random(5)
    stock = ["".join(pick.choice("ab é") for _ in range(pick.choice([4, 5, 9, 33, 100]))) for _ in range(25)]

    def changed(line):
        k, kind = pick.randrange(len(line)), pick.random()
        return line if kind < .3 else line[:k] + line[k + 1:] if kind < .5 else line[:k] + "é" + line[k:] if kind < .7 else line[:k] + "b" + line[k + 1:]
    rows = [(i, "\n".join(changed(pick.choice(stock)) for _ in range(pick.randint(1, 5))), 0) for i in range(50)] + [(90, None, 0), (91, "", 0), (None, stock[0], 0)]
    seen, want = [], {}
    for i, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            alike = [s for s in seen if s == line or min(len(s), len(line)) >= 4 and (near(line, s) or one_word(line, s))]
            if i is None or not line or not alike:
                kept.append(line)
            if i is not None and line:
                seen.append(line)
        want[i] = None if text is None else "\n".join(kept)
    df = spark.createDataFrame(rows, "doc_id long, text string, gone int")
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(df, min_chars=4).collect()} == want


def test_short_lines_repeat_exactly(spark):
    df = spark.createDataFrame([(1, "Menu\n\nHome"), (2, "Menu\n\nHomes"), (3, "-\n-")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(df).collect()} == {1: "Menu\n\nHome", 2: "\nHomes", 3: "-"}


def test_lines_with_one_changed_word(spark):
    line = "one two three four five six seven eight nine"
    rows = [(1, line), (2, line.replace("five", "hundred")), (3, line.replace("one ", "")), (4, line + " ten"), (5, line.replace("two", "2").replace("six", "6")),
            (6, line.replace("nine", "x" * 40)), (7, "lines of few words stay here"), (8, "lines of few words remain here"), (9, line.replace("two three", "twothree"))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in lines.drop_repeated_lines(df).where("text <> ''").collect()} == {1, 5, 6, 7, 8}
    assert {r.doc_id for r in lines.drop_repeated_lines(df, min_words=5, max_edits=50).where("text <> ''").collect()} == {1, 5, 7}


def test_changed_words_against_all_pairs(spark):
    pick = random.Random(6)
    stock = [[pick.choice(["a", "bc", "déf", ""]) for _ in range(pick.choice([2, 3, 9, 70]))] for _ in range(12)]

    def changed(words):
        k, new = pick.randrange(len(words)), pick.choice([[], ["new"], ["a", "x"], ["other"]])
        return " ".join(words[:k] + new + words[k + 1:])
    rows = [(i, changed(pick.choice(stock))) for i in range(150)]
    rows = [(i, t) for i, t in rows if len(t) >= 3]
    want = {i for k, (i, t) in enumerate(rows) if not any(near(t, s) or one_word(t, s, 3) for _, s in rows[:k])}
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=3, min_words=3)
    assert {r.doc_id for r in got.where("text <> ''").collect()} == want


def test_simhash_links_against_all_pairs(spark, docs):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    base = [[pick.choice(words) for _ in range(200)] for _ in range(8)]
    rows = [(i, " ".join(w if pick.random() > .01 else "new" for w in pick.choice(base))) for i in range(1000, 1150)]
    df = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    codes = {r.doc_id: simhash.fingerprint(r.text) for r in df.collect()}
    component = {i: i for i in codes}
    for _ in range(20):
        component = {i: min(component[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3) for i in codes}
    got = simhash.near_duplicates(df).collect()
    assert {r.doc_id: r.component_id for r in got} == component
    assert len(set(component.values())) < len(codes)
    assert {r.doc_id for r in simhash.keep_one(df).collect()} == set(component.values())


def test_benchmark_passages(spark, docs):
    item = "one two three four five six seven eight nine ten eleven"  # made up for the test
    rows = [(1, f"Intro, {item.upper()}! End"), (2, "one two three"), (3, "short-item here"), (4, None), (5, "nothing")]
    df, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("a", item), ("b", "Short item"), ("c", None), ("d", "!")], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(df, bench).collect()}
    assert got == {1: (13, 11, ["a"]), 2: (3, 0, []), 3: (3, 2, ["b"]), 4: (0, 0, []), 5: (1, 0, [])}
    assert {r.doc_id for r in decontamination.remove_passages(df, bench).collect()} == {2, 4, 5}
    cut = {r.doc_id: r.text for r in decontamination.remove_passages(df, bench, whole_documents=False).collect()}
    assert cut[1].split() == ["Intro,", "!", "End"] and cut[3] == "- here" and cut[2] == "one two three"
    assert decontamination.remove_passages(docs, bench.limit(0)).count() == docs.count()


@pytest.mark.parametrize("base", [None, 1])  # with 1, windows of the same words in another order share a hash
def test_benchmark_passages_against_all_windows(spark, monkeypatch, base):
    if base:
        monkeypatch.setattr(decontamination, "_BASE", np.uint64(base))
    pick = random.Random(5)
    text = lambda n: " ".join(pick.choice("abcd") for _ in range(n))
    texts, items = [text(pick.randrange(60)) for _ in range(60)], [text(pick.randrange(9)) for _ in range(40)]
    want = {}
    for i, t in enumerate(texts):
        own, hit, names = t.split(), set(), set()
        for k, item in enumerate(items):
            words = item.split()
            n = min(5, len(words))
            for w in {tuple(words[j:j + n]) for j in range(len(words) - n + 1)} if n else ():
                at = [j for j in range(len(own) - n + 1) if tuple(own[j:j + n]) == w]
                hit |= {j + d for j in at for d in range(n)}
                names |= {str(k)} if at else set()
        want[i] = (len(own), len(hit), sorted(names))
    df, bench = (spark.createDataFrame(list(enumerate(x)), "doc_id long, text string") for x in (texts, items))
    got = decontamination.find_passages(df, bench, item_column="doc_id", window=5).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want


def test_rows_of_one_id_under_a_large_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 2)
    bench = spark.createDataFrame([("a", "red fox"), ("b", "fox runs"), ("c", "blue sky"), ("d", "old tree")], "item_id string, text string")
    df = spark.createDataFrame([(1, "a red fox runs"), (1, "blue sky"), (None, "old tree"), (None, "none")], "doc_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(df, bench).collect()]
    assert sorted(got, key=str) == sorted([(1, 4, 3, ["a", "b"]), (1, 2, 2, ["c"]), (None, 2, 2, ["d"]), (None, 1, 0, [])], key=str)


def test_personal_data(spark, docs):
    text = "mail a.b@x.org, host 10.0.0.256 or 10.0.0.1, card 4111 1111 1111 1111, iban GB82 WEST 1234 5698 7654 32"  # made up for the test
    kinds = [(k, text[a:b]) for a, b, k, _ in personal_data.find_spans(text)]
    assert kinds == [("email", "a.b@x.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert personal_data.find_personal_data(docs).where(F.size("spans") > 0).count() == 0
    assert personal_data.redact(spark.createDataFrame([(1, "to a@b.cd now")], "doc_id long, text string")).first().text == "to <email> now"


@pytest.mark.parametrize("text", ["DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "NR12 DE89 3704 0044 0532 0130 00 2024", "DE89370400440532013000 EUR 50"])
def test_account_numbers_among_capitals(text):  # a published sample number, the rest made up for the test
    found = [text[a:b].replace(" ", "") for a, b, kind, _ in personal_data.find_spans(text) if kind == "iban"]
    assert found == ["DE89370400440532013000"]


def test_languages_and_quality(spark, docs):
    pick = random.Random(1)
    stems = {"xx": ["tion", "ing", "the", "er"], "yy": ["ung", "sch", "ein", "der"]}
    rows = [(i, " ".join("".join(pick.choices(stems[k], k=2)) + ("###" if i % 3 == 0 else "") for _ in range(40)), k, int(i % 3 > 0))
            for i in range(300) for k in [pick.choice(["xx", "yy"])]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    train, test = df.where("doc_id < 200"), df.where("doc_id >= 200")
    model = languages.fit_languages(train, languages.vocabulary_pieces(vocabulary("piece_bpe_32k.model")))
    right = languages.identify(test, model).join(test, "doc_id").where("lang = lang_pred").count()
    assert right >= 0.95 * test.count()
    none = languages.identify(spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string"), model).collect()
    assert [(r.lang_pred, r.score) for r in none] == [("und", 0.0)] * 2
    assert languages.identify(docs, model).where("score between 0 and 1").count() == docs.count()
    scorer = quality.fit_quality(train, train.select("doc_id", "quality"))
    scored = quality.score_quality(test, scorer).join(test, "doc_id")
    assert scored.where("(score >= 0.5) = (quality = 1)").count() >= 0.95 * test.count()
    assert quality.score_quality(docs, scorer).where("score between 0 and 1").count() == docs.count()
    blank = quality.fit_quality(train, train.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality.score_quality(test, blank).collect()} == {0.5}


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    model, ranks = vocabulary("word_bpe_49k.json").decode(), vocabulary("byte_bpe_multi_50k.tiktoken")
    token_store.write_store(none, str(tmp_path / "empty"), model, end_id=1)
    for df in (lines.drop_repeated_lines(none), simhash.near_duplicates(none), byte_pairs.encode_documents(none, ranks), personal_data.find_personal_data(none),
               token_counts.count_tokens(none, vocabulary("byte_bpe_50k.json").decode()), token_store.read_store(spark, str(tmp_path / "empty"))):
        assert df.count() == 0


def test_fingerprint_of_no_words():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \t") == 0


def test_one_row_stays_of_each_group(spark):
    text = "one two three four five six"
    rows = [(1, text, "a"), (1, text, "a"), (1, "another text of its own", "b"), (2, text, "c"), (None, text, "d"), (3, "alone here for once", "e"),
            (None, "no id at all", "f"), (None, "no id at all", "g"), (None, None, "h")]
    df = spark.createDataFrame(rows, "doc_id long, text string, code string")
    got = sorted(simhash.keep_one(df).collect(), key=lambda r: (r.doc_id or 9, r.text or ""))
    assert [r.doc_id for r in got] == [1, 3, None, None] and [r.text for r in got[1:]] == ["alone here for once", None, "no id at all"]
    assert df.columns == simhash.keep_one(df).columns
