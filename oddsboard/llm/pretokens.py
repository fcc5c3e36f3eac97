"""Texts cut into pieces that a tokenizer encodes independently of each other.

Byte-pair encoders first split a text by a pattern and then encode each match alone. The pieces
here are runs of such matches, cut only where the pattern always cuts, so the ids of a text are
the ids of its pieces one after another. Arrow does the cutting for ordinary text; texts with other
white space take the slower pattern in Python. Both give pieces of the same meaning."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddsboard.llm.batches import coded, filled

_WHITE = "\\t\\x0B\\f\\r\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
#: White space other than single blanks and line ends between visible characters, and control characters.
_UNEVEN = rf"^[ \n]|[ \n]$|[ \n][ \n]|[\x00-\x08\x0E-\x1F{_WHITE}]"
#: Boundary between a letter or digit and a following sign.
_SIGN = r"([\pL\pN])([!-/:-@\[-`{-~])"
_CHUNK = re.compile("(?: ?[^\\s\\x1c-\\x1f]|[\\x1c-\\x1f])(?:[^\\s]|[\\x1c-\\x1f])*|\\s+(?!\\S)|\\s+")
#: First characters of pieces without a leading blank: verbatim text, or a sign after a letter.
_BARE, _JOINED = "\x00", "\x01"


def _arranged(lists: list[pa.Array], rows: list[np.ndarray]) -> pa.Array:
    """Lists of several sources in the order of their row numbers."""
    if len(rows[1]) == 0:
        return lists[0]
    return pa.concat_arrays([x.cast(pa.list_(pa.string())) for x in lists]).take(pa.array(np.argsort(np.concatenate(rows))))


def byte_level_pieces(texts: pa.Array, whole: str | None = None) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Offsets, codes and distinct pieces for the split pattern of byte-level encoders, in which a
    blank belongs to the word after it. A text that contains ``whole`` stays one piece."""
    texts = filled(texts)
    uneven = pc.match_substring_regex(texts, _UNEVEN)
    if whole:
        uneven = pc.or_(uneven, pc.match_substring(texts, whole))
    uneven = uneven.to_numpy(zero_copy_only=False)
    plain, other = np.flatnonzero(~uneven), np.flatnonzero(uneven)
    even = pc.replace_substring(pc.replace_substring_regex(texts.take(pa.array(plain)), _SIGN, "\\1 \x01\\2"), "\n", " \n")
    lists = pc.split_pattern(pc.binary_join_element_wise(_BARE, even, ""), " ")
    cut = [[_BARE + t] if whole and whole in t else [_BARE + c for c in _chunks(t)] for t in texts.take(pa.array(other)).to_pylist()]
    starts, codes, distinct = coded(_arranged([lists, pa.array(cut, pa.list_(pa.string()))], [plain, other]))
    return starts, codes, [p[1:] if p[0:1] in (_BARE, _JOINED) else p if p[0:1] == "\n" else " " + p for p in distinct.to_pylist()]


def _chunks(text: str) -> list[str]:
    """Visible runs with the blank before them, and white space, as the split pattern cuts them."""
    if re.search("[\x1c-\x1f]", text):  # Python counts these as white space, the pattern does not
        return [text]
    return _CHUNK.findall(text)


_MARK = r"[!-/:-@\[-`{-~]"
#: Anything but Latin text in composed form, in which lower-casing and normalising act on single
#: characters; also ends of special tokens, and signs next to an apostrophe, which may begin a contraction.
_SPECIAL_CASE = rf"[^\t\n\r -~\x{{A0}}-\x{{12F}}\x{{131}}-\x{{17F}}]|\|>|'{_MARK}|{_MARK}'"
_MARKS = r"([!-&(-/:-@\[-`{-~]+)"


def word_level_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Offsets, codes and distinct pieces for encoders that lower-case and drop white space."""
    texts = filled(texts)
    foreign = pc.match_substring_regex(texts, _SPECIAL_CASE).to_numpy(zero_copy_only=False)
    plain, other = np.flatnonzero(~foreign), np.flatnonzero(foreign)
    even = pc.replace_substring_regex(pc.utf8_lower(texts.take(pa.array(plain))), _MARKS, r" \1 ")
    cut = [[t] if re.search("[\x1c-\x1f]", t) else t.split() for t in texts.take(pa.array(other)).to_pylist()]
    starts, codes, distinct = coded(_arranged([pc.utf8_split_whitespace(even), pa.array(cut, pa.list_(pa.string()))], [plain, other]))
    return starts, codes, distinct.to_pylist()
