"""Personal data: patterns propose spans, checksums confirm them, nearby words weigh them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsboard.llm.batches import filled, slices

#: Kinds in the order in which spans of one start are listed. The first four are always reported
#: once confirmed; the others need a score of MIN_SCORE, which takes a checksum or a context word.
KINDS = ["email", "ip", "card", "phone", "iban", "ssn", "national_phone"]
MIN_SCORE = 0.6
NEARBY = 40
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
#: Characters of an account number by country; other countries may end at any word.
_IBAN_LENGTHS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NATIONAL = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write)\b"), "ip": re.compile(r"(?i)\b(?:ip|host|server|address)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|debit|payment)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax)\b"), "iban": re.compile(r"(?i)\b(?:iban|account|bank|transfer)\b"),
    "ssn": re.compile(r"(?i)\b(?:ssn|social security)\b"), "national_phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax)\b"),
}
_PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4, "national_phone": 0.4}


def luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    return sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits))) % 10 == 0


def mod97(code: str) -> bool:
    """Check digits of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers with right check digits. Capitals and numbers that follow one do not belong to
    it, so it ends at its country's length or else at the last word end that the digits confirm."""
    floor = 0
    for m in _IBAN.finditer(text):
        if m.start() < floor:
            continue
        ends = [i + 1 for i, c in enumerate(m[1]) if c != " "]
        length = _IBAN_LENGTHS.get(m[1][:2])
        for n in range(len(ends), 14, -1) if length is None else [length] if length <= len(ends) else []:
            stop = m.start() + ends[n - 1]
            if not (text[stop:stop + 1].isalnum() or text[stop:stop + 1] == "_") and mod97(text[m.start():stop].replace(" ", "")):
                floor = stop
                yield m.start(), stop
                break


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, ``@`` and a domain with a dot, found from each ``@``."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at + 1) if start < at else None
        if m:
            yield start, m.end()
        floor = m.end() if m else at + 1
        at = text.find("@", floor)


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """Spans ``(start, end, kind, score)`` in code points, by start and then kind."""
    digits = lambda s: "".join(c for c in s if "0" <= c <= "9")
    found = [(a, b, "email") for a, b in _emails(text)]
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in _CARD.finditer(text) if 12 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    taken = sorted((a, b) for a, b, _ in found)
    extra = [(a, b, "iban") for a, b in _ibans(text)]
    extra += [(*m.span(), kind) for kind, rx in (("ssn", _SSN), ("national_phone", _NATIONAL)) for m in rx.finditer(text)]
    out = []
    for a, b, kind in found + [x for x in extra if x[2] == "iban" or not any(s < x[1] and x[0] < e for s, e in taken)]:
        near = _CONTEXT[kind].search(text[max(0, a - NEARBY):a]) or _CONTEXT[kind].search(text[b:b + NEARBY])
        score = min(1.0, _PRIOR[kind] + (0.3 if near else 0.0))
        if kind in KINDS[:4] or score >= MIN_SCORE:
            out.append((a, b, kind, score))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``spans`` (array of kind, start, end, score) of every row, by start and kind.
    Positions count code points, the end excluded. Null and empty texts have no spans."""
    kind = docs.schema[id_column].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            texts = filled(part.column(1))
            likely = pc.match_substring_regex(texts, "[0-9@]")  # every kind needs one of these
            spans: list[list] = [[] for _ in range(part.num_rows)]
            for k in pc.indices_nonzero(likely).to_pylist():
                spans[k] = [dict(zip(("start", "end", "kind", "score"), s, strict=True)) for s in find_spans(texts[k].as_py())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(span))], [id_column, "spans"])

    return docs.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {kind}, spans array<struct<kind:string,start:int,end:int,score:double>>")


def redact(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; overlapping spans count as one,
    named by the first. Other columns stay as they are."""
    at = docs.columns.index(text_column)

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        kept, last = [], 0
        for a, b, kind, _ in find_spans(text):
            if a >= last:
                kept += [text[last:a], f"<{kind}>"]
            last = max(last, b)
        return "".join([*kept, text[last:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, at):
            field = part.schema.field(at)
            yield part.set_column(at, field, pa.array([clean(t) for t in part.column(at).to_pylist()], field.type))

    return docs.mapInArrow(run, docs.schema)
