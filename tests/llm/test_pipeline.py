"""The staged corpus pipeline on small made-up tables: what each stage removes, and odd rows."""

import random

import corpus_pipeline
import pytest

from oddsboard.llm import byte_pairs
from oddsboard.llm.queries import vocabulary

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, gone int, code int, lines string, n int"


def write_tables(spark, folder, documents, labels, items):
    spark.createDataFrame([(i, t, None, None, None if t is None else len(t), None, 1, 2, "x", None) for i, t in documents], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    pick = random.Random(8)
    words = ["".join(pick.choices("abcdefghilmnorstu", k=pick.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(pick.choices(words, k=n)) + "."
    good = {i: "\n".join(prose(30) for _ in range(4)) for i in range(200)}
    junk = {i: "".join(pick.choices("#$%&*0123456789 ", k=600)) for i in range(200, 300)}
    item, shared = prose(14), prose(40)
    extra = {300: good[3], 301: prose(60) + "\n" + item + "\n" + prose(60), 302: prose(50) + "\n" + shared, 303: prose(50) + "\n" + shared,
             304: good[5].replace(good[5].split()[50], "other", 1), 305: None, 306: ""}
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i < 200), 0) for i in range(300)] + [(None, 1, 0), (7, None, None)]
    write_tables(spark, folder, [*(good | junk | extra).items()], labels, [("a", item), ("b", None)])
    return folder, good, junk, extra, item, shared


def test_each_stage_on_whole_documents(spark, corpus):
    folder, good, junk, extra, item, shared = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    texts = lambda df: {r.doc_id: r.text for r in df.collect()}
    kept = stages["quality"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert not texts(kept).keys() & junk.keys() and good.keys() <= texts(kept).keys()
    cut = stages["repeated lines"](spark, docs, folder)
    lines = texts(cut)
    assert cut.columns == docs.columns and {i: lines[i] for i in good} == good
    assert lines[300] == "" and lines[303] == extra[303].split("\n")[0] and lines[302] == extra[302] and lines[305] is None
    single = stages["near copies"](spark, docs, folder)
    assert single.columns == docs.columns and good.keys() <= texts(single).keys() and 300 not in texts(single)
    clean = stages["benchmark"](spark, docs, folder)
    assert clean.columns == docs.columns and texts(docs).keys() - texts(clean).keys() == {301}


def test_whole_run(spark, corpus):
    folder, good, junk, *_ = corpus
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert good.keys() <= rows.keys() and not junk.keys() & rows.keys() and 301 not in rows
    assert all(rows[i].n_tokens > 0 for i in good)
    ranks = {i: t for t, i in byte_pairs.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken")).items()}
    assert all(b"".join(ranks[t] for t in rows[i].ids).decode() == good[i] for i in good)


def test_tables_without_rows(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_nulls_in_every_column(spark, tmp_path):
    write_tables(spark, str(tmp_path), [(None, None), (None, "one text"), (1, None), (1, None), (2, "one text"), (2, "one text")], [(None, None, None)], [(None, None)])
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [1, 2]
