"""Line deduplication: of lines that are equal, or differ by one character or one word, the earliest stays.

Two lines are one edit apart exactly when they agree after the edited place is deleted from both.
Emitting a key for every deletion of every line would multiply the corpus by its line length, so
the deletion is narrowed down in steps: first about half the words of a line are deleted, then half
its characters or words, then a part of that half, down to a single character or word. After each
step only lines go on whose remainder some other line shares, which in ordinary text are very few.
Everything here is built from DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.session import cut_lineage

PARTS = 32
BROADCAST_ROWS = 1_000_000


def _small(df: DataFrame) -> DataFrame:
    """A written table of few columns of numbers, broadcast when its counted rows are few enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``id, n`` and two independent hashes of every line that is not empty, with the hashes of its
    :func:`outer words <_outer_words>`, which lines of fewer than ``min_chars`` characters lack.

    Texts are split and hashed once; what finds the lines to remove reads these numbers."""
    lines = docs.where("id is not null").select("id", F.posexplode(F.split("text", "\n")).alias("n", "line"))
    hashes = [F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")]
    return _outer_words(lines.where("line <> ''").select("id", "n", "line", *hashes), min_chars)


def line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (rows ``h1, h2, id, n``) with the text of each line."""
    places = wanted.groupBy("id").agg(F.collect_list(F.struct("n", "h1", "h2")).alias("places"))
    places = F.broadcast(places) if wanted.count() <= BROADCAST_ROWS else places
    found = docs.select("id", F.split("text", "\n").alias("lines")).join(places, "id").select("id", "lines", F.inline("places"))
    texts = found.select("h1", "h2", "id", "n", F.get("lines", F.col("n")).alias("line"))
    return texts.where((F.xxhash64("line") == F.col("h1")) & (F.xxhash64(F.lit(1), "line") == F.col("h2")))  # ids may repeat


def _n_words() -> Column:
    """Words of a line: what stands between single blanks."""
    return F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1


def _words(count: Column) -> Column:
    """The first ``count`` words of a line, or the last ones for a negative count."""
    return F.call_function("substring_index", F.col("line"), F.lit(" "), count)


def _outer_words(lines: DataFrame, min_chars: int) -> DataFrame:
    """``lines`` with ``outer`` in place of the text: hashes of the first and of the last half of a line's
    words, in the layout of its own number of words and in that of one more. The middle word is in neither
    half, so an edited blank, which touches the words on both sides, leaves one half whole, as does any
    other single edit. The two layouts share a half, which is cut once."""
    sized = lines.withColumn("size", F.when(F.length("line") >= min_chars, _n_words()))
    half, odd = F.shiftright("size", 1), F.col("size") % 2 == 1
    cut = lambda count: F.when(F.col("size").isNotNull(), F.xxhash64(_words(count)))
    halves = sized.select("id", "n", "h1", "h2", "size", odd.alias("odd"), cut(half).alias("first"), cut(-half).alias("last"),
                          cut(F.when(odd, half + 1).otherwise(F.least(1 - half, F.lit(0)))).alias("other"))
    own, more = F.col("size"), F.col("size") + 1
    keys = F.array(F.xxhash64(own, F.lit(False), "first"), F.xxhash64(more, F.lit(True), "last"),
                   F.xxhash64(own, F.lit(True), F.when(F.col("odd"), F.col("last")).otherwise(F.col("other"))),
                   F.xxhash64(more, F.lit(False), F.when(F.col("odd"), F.col("other")).otherwise(F.col("first"))))
    return halves.select("id", "n", "h1", "h2", F.when(F.col("size").isNotNull(), keys).alias("outer"))


def _remainder(by_word: Column, size: Column, begin: Column, stop: Column) -> Column:
    """Hash of a line without the characters, or words, from ``begin`` to ``stop`` of a layout of ``size``
    of them. A line one shorter than its layout lacks the one an edit would insert there."""
    left = F.when(by_word, _words(begin)).otherwise(F.substring("line", F.lit(1), begin))
    right = F.when(by_word, _words(stop - size)).otherwise(F.substring("line", F.length("line") - size + stop + 1, size))
    return F.xxhash64(by_word, size, begin, stop, left, right)


def _halves() -> Column:
    """The two halves of a line in the layout of its own size and in that of one more, by characters and by words."""
    sizes = [(F.lit(by_word), n + more) for by_word, n in ((False, F.length("line")), (True, _n_words())) for more in (0, 1)]
    return F.array(*[_keyed(by_word, size, begin, stop) for by_word, size in sizes for half in [F.shiftright(size, 1)]
                     for begin, stop in ((F.lit(0), half), (half, size))])


def _parts() -> Column:
    """The deleted stretch ``span`` in up to ``PARTS`` spans of about equal length."""
    by_word, size, begin, width = F.col("span.by_word"), F.col("span.size"), F.col("span.begin"), F.col("span.stop") - F.col("span.begin")
    n = F.least(F.lit(PARTS), width)
    edge = lambda i: (begin + F.floor(i * width / n)).cast("int")
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: _keyed(by_word, size, edge(i), edge(i + 1)))


def _keyed(by_word: Column, size: Column, begin: Column, stop: Column) -> Column:
    span = F.struct(by_word.alias("by_word"), size.alias("size"), begin.alias("begin"), stop.alias("stop"))
    return F.struct(_remainder(by_word, size, begin, stop).alias("key"), span.alias("span"))


def _shared(keys: DataFrame) -> DataFrame:
    """Keys (rows ``key, h1``) that two different lines have."""
    held = keys.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low <> high").select("key")
    return _small(cut_lineage(held, "shared-remainders"))


def near_repeats(docs: DataFrame, lines: DataFrame, min_words: int, max_edits: int) -> DataFrame:
    """``id, n`` of the first occurrence of each line that has an earlier line one character or one word
    away. A changed word counts in lines of ``min_words`` or more words, if it and its blank have at
    most ``max_edits`` characters."""
    outer = lines.select("h1", "h2", "id", "n", F.explode("outer").alias("key"))
    alike = outer.join(_shared(outer.select("h1", "key")), "key").groupBy("h1", "h2").agg(F.min(F.struct("id", "n")).alias("at"))
    alike = cut_lineage(line_texts(docs, cut_lineage(alike.select("h1", "h2", "at.*"), "alike-places")), "alike-lines")
    keyed = alike.select("*", F.inline(_halves())).where(~F.col("span.by_word") | (F.col("span.size") >= min_words))
    word = F.get(F.split("line", " "), F.col("span.begin"))
    fits = ~F.col("span.by_word") | (_n_words() < F.col("span.size")) | (F.length(word) < max_edits)
    found = None
    while True:
        held = cut_lineage(keyed.join(_shared(keyed.select("h1", "key")), "key"), "near-lines")
        single = held.where("span.stop - span.begin = 1").where(fits)
        earliest = single.groupBy("key").agg(F.min(F.struct("id", "n", "line")).alias("first"))
        apart = F.when(F.col("span.by_word"), F.levenshtein("line", "first.line", max_edits)).otherwise(F.levenshtein("line", "first.line", 1))
        later = single.join(earliest, "key").where((F.struct("id", "n") > F.struct("first.id", "first.n")) & (apart >= 0)).select("id", "n")
        found = later if found is None else found.union(later)
        open_ = held.where("span.stop - span.begin > 1")
        if open_.isEmpty():
            return found.distinct()
        keyed = open_.select("h1", "h2", "id", "n", "line", F.inline(_parts()))


def repeated_lines(docs: DataFrame, min_chars: int, min_words: int, max_edits: int) -> DataFrame:
    """``id, gone``: the numbers of the lines to remove from each document."""
    lines = cut_lineage(hashed_lines(docs, min_chars), "hashed-lines")
    counts = lines.groupBy("h1", "h2").agg(F.count("*").alias("copies"), F.min(F.struct("id", "n")).alias("first"))
    repeated = _small(cut_lineage(counts.where("copies > 1").select("h1", "h2", "first"), "repeated-lines"))
    copies = lines.join(repeated, ["h1", "h2"]).where(F.struct("id", "n") > F.col("first")).select("id", "n")
    gone = cut_lineage(copies.union(near_repeats(docs, lines, min_words, max_edits)), "lines-to-remove")
    per_document = gone.groupBy("id").agg(F.sort_array(F.collect_set("n")).alias("gone"))
    return F.broadcast(per_document) if gone.count() <= BROADCAST_ROWS else per_document


def drop_repeated_lines(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 20,
                        min_words: int = 8, max_edits: int = 32, counts: bool = False) -> DataFrame:
    """``docs`` with every line removed that repeats an earlier line or, from ``min_chars`` characters on, is
    one inserted, deleted or replaced character away from one; in lines of ``min_words`` or more words also
    one such word, if the edit takes at most ``max_edits`` characters. Documents are ordered by id, lines by place.

    Empty lines stay. A text of which
    nothing is left becomes empty; null texts stay null, and rows without an id stay whole. Rows
    that repeat an id count as one document. With ``counts`` the columns ``n_lines`` and
    ``n_removed`` follow those of ``docs``, which then must not have them."""
    found = repeated_lines(docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")),
                           min_chars, min_words, max_edits)
    others = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column]).alias("others")]
    cut = docs.select(F.col(f"`{id_column}`").alias("id"), F.split(F.col(f"`{text_column}`"), "\n").alias("lines"), *others)
    joined = cut.join(found, "id", "left").select("lines", "others", F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))
    edge = lambda i: F.when(i == 0, -1).when(i > F.size("gone"), F.size("lines")).otherwise(F.get("gone", i - 1))
    between = F.transform(F.sequence(F.lit(0), F.size("gone")), lambda i: F.slice("lines", edge(i) + 2, edge(i + 1) - edge(i) - 1))
    kept = F.array_join(F.when(F.size("gone") == 0, F.col("lines")).otherwise(F.flatten(between)), "\n")
    columns = [kept.alias(c) if c == text_column else F.col(f"others.`{c}`") for c in docs.columns]
    if counts:
        columns += [F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.size("gone").alias("n_removed")]
    return joined.select(*columns)
