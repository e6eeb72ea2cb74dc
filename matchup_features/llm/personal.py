"""Find personal data in text: patterns propose, checksums confirm, and nearby words adjust the score.

Addresses, payment cards and international phone numbers are reported wherever they are well formed. Bank accounts
count once their checksum holds. National ids, routing numbers and local phone numbers look like any other number,
so they are reported only where a word nearby says what they are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

CONTEXT = 40
REPORTED = 0.5
CONFIRMED, NEAR_WORD, OTHER_WORD = 0.4, 0.3, -0.3
SPAN = "array<struct<start:int,`end`:int,kind:string,score:double>>"


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(text: str) -> bool:
    """Every second digit from the right counts double, less 9 above 9; the sum ends in 0."""
    numbers = [int(d) for d in digits(text)[::-1]]
    return sum(numbers[::2] + [2 * n - 9 * (n > 4) for n in numbers[1::2]]) % 10 == 0


def mod_97(text: str) -> bool:
    """The account with its first four characters last, letters as 10 to 35, leaves 1 when divided by 97."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def routing(text: str) -> bool:
    return sum(int(d) * weight for d, weight in zip(text, (3, 7, 1) * 3, strict=True)) % 10 == 0


def _octets(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


class Kind(NamedTuple):
    """`valid` drops a match; `checksum` confirms one. `words` nearby speak for the kind, `others` against it."""

    pattern: str
    score: float
    valid: Callable[[str], bool] | None = None
    checksum: Callable[[str], bool] | None = None
    words: str = ""
    others: str = ""


# In the order in which spans at one place are listed. An e-mail address is found by its domain; what stands
# before the @ is read backwards, so that long runs of letters aren't searched again from every letter.
KINDS = {
    "email": Kind(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", 0.8, words="mail|contact|write|reply"),
    "ip": Kind(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, _octets, words="ip|address|host|server|login",
               others="version|release|section"),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9])++", 0.3, lambda t: 14 <= len(digits(t)) <= 19 and luhn(t), luhn,
                 "card|visa|credit|debit|payment", "isbn|order|tracking"),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, lambda t: 10 <= len(digits(t)) <= 15,
                  words="phone|call|tel|mobile|fax"),
    "iban": Kind(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", 0.2, mod_97, mod_97,
                 "iban|account|bank|konto|compte|cuenta"),
    "national_id": Kind(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3,
                        words="ssn|social security"),
    "routing": Kind(r"(?<![0-9.-])[0-9]{9}(?![0-9.-])", 0.0, routing, routing, "routing|aba"),
    "local_phone": Kind(r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])", 0.3,
                        words="phone|call|tel|mobile|fax"),
}
BASE = ["email", "ip", "card", "phone"]
PATTERNS = {name: re.compile(kind.pattern) for name, kind in KINDS.items()}
ORDER = {name: place for place, name in enumerate(KINDS)}
WORDS = {name: [re.compile(rf"\b(?:{words})", re.IGNORECASE) if words else None for words in (kind.words, kind.others)]
         for name, kind in KINDS.items()}
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"


def _places(text: str, name: str) -> Iterator[tuple[int, int]]:
    if name != "email":
        yield from (m.span() for m in PATTERNS[name].finditer(text))
        return
    free = 0  # where text begins that belongs to no address and stands behind the last @
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        found = PATTERNS[name].match(text, at) if start < at else None
        free = at + 1
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", free)


def _matches(text: str, name: str) -> Iterator[tuple[int, int]]:
    valid = KINDS[name].valid
    return (place for place in _places(text, name) if valid is None or valid(text[slice(*place)]))


def _score(text: str, start: int, end: int, name: str) -> float:
    around = text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]
    near, other = (bool(words and words.search(around)) for words in WORDS[name])
    confirmed = KINDS[name].checksum is not None and KINDS[name].checksum(text[start:end])
    total = KINDS[name].score + CONFIRMED * confirmed + NEAR_WORD * near + OTHER_WORD * other
    return round(min(1.0, max(0.0, total)), 2)


def spans_of(text: str | None) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, score) in order of start and kind; places count code points, `end` is exclusive.

    Kinds outside `BASE` need a score of `REPORTED`, and text that no base span covers.
    """
    if not text:
        return []
    found = [(*place, name) for name in BASE for place in _matches(text, name)]
    taken = sorted(found)
    starts, ends = [s[0] for s in taken], list(accumulate((s[1] for s in taken), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or ends[before - 1] <= start

    found += [(*place, name) for name in KINDS if name not in BASE for place in _matches(text, name) if free(*place)]
    scored = [(start, end, name, _score(text, start, end, name)) for start, end, name in found]
    return sorted((s for s in scored if s[2] in BASE or s[3] >= REPORTED), key=lambda s: (s[0], ORDER[s[2]]))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id and spans, an array of (start, end, kind, score).

    A NULL text is empty and has no spans. Rows with repeated or NULL ids are searched like any other.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                                   ("score", pa.float64())]))
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind", "score"), s)) for s in spans_of(t.as_py())]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    return rows.mapInArrow(search, f"doc_id {rows.schema[0].dataType.simpleString()}, spans {SPAN}")


def masked(text: str | None) -> str | None:
    """`text` with each span replaced by its kind; of overlapping spans, the first one names the place."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end, kind, _ in spans_of(text):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """`docs` with personal data in the text replaced by its kind, such as <email>; other columns are unchanged."""
    place = docs.columns.index(text_column)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(t.as_py()) for t in batch.column(place)], batch.schema[place].type)
            yield pa.RecordBatch.from_arrays(
                [texts if i == place else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)
