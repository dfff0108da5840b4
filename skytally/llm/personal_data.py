"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Four kinds are kept whenever their check passes: email, ip, card and phone. Further
kinds (iban, social, secret) are kept when their score, raised or lowered by the words
before them, reaches a threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.shared import free_names

KINDS = ("email", "ip", "card", "phone", "iban", "social", "secret")
THRESHOLD = 0.5
CONTEXT_CHARS = 40

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit before the start would have begun the same run of digits earlier.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SOCIAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
SECRET = re.compile(r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9_-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,})(?![A-Za-z0-9])")
SECRET_STARTS = ("AKIA", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "sk-", "xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-")
DIGIT = re.compile("[0-9]")

#: Score of a confirmed span before its context is read, and words before it that speak for or against it.
PRIOR = {"iban": 0.8, "social": 0.4, "secret": 0.9}
HINTS = {
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|konto|cuenta|compte)\b"),
    "social": re.compile(r"(?i)\b(?:ssn|social|security|insurance|tax)\b"),
    "secret": re.compile(r"(?i)\b(?:key|token|secret|password)\b"),
}
DOUBTS = re.compile(r"(?i)\b(?:example|sample|isbn|version|part|order|serial)\b")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    bare = account.replace(" ", "")
    return 15 <= len(bare) <= 34 and int("".join(str(int(c, 36)) for c in bare[4:] + bare[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, @ and a dotted domain; found from each @, so long words cost no more."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
                start -= 1
            if start < at:
                yield start, domain.end()
                done = domain.end()
        at = text.find("@", max(at + 1, done))


def find_spans(text: str) -> list[Span]:
    """All spans of a text by start, then kind; offsets count code points, ends are exclusive."""
    found = [Span("email", a, b, 1.0) for a, b in emails(text)]
    if DIGIT.search(text):
        found += [Span("ip", *m.span(), 1.0) for m in IP.finditer(text) if all(len(x) <= 3 and int(x or 0) <= 255 for x in (p.lstrip("0") for p in m[0].split(".")))]
        for m in CARD.finditer(text):
            if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                found.append(Span("card", *m.span(), 1.0))
        found += [Span("phone", *m.span(), 1.0) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    checked = [("iban", IBAN, mod97), ("social", SOCIAL, bool)] if DIGIT.search(text) else []
    if any(start in text for start in SECRET_STARTS):
        checked.append(("secret", SECRET, bool))
    for kind, pattern, valid in checked:
        for m in pattern.finditer(text):
            if valid(m[0]):
                before = text[max(0, m.start() - CONTEXT_CHARS) : m.start()]
                score = PRIOR[kind] + 0.3 * bool(HINTS[kind].search(before)) - 0.3 * bool(DOUBTS.search(before))
                if score >= THRESHOLD:
                    found.append(Span(kind, *m.span(), round(min(score, 1.0), 2)))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without its text but with `spans`, the personal data in it (none for a null or empty text).

    The text is the only column that goes through Python beside the others kept; a
    column of the name `spans` keeps its name and the new one gets underscores after it.
    """
    spans, = free_names(docs.drop(text), "spans")
    kept = docs.drop(text)
    names = [f.name for f in kept.schema]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), f"`{spans}` {SPANS}"])
    item = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[s._asdict() for s in find_spans(t.as_py() or "")] for t in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, item)], [*names, spans])

    return docs.select(*(F.col(f"`{n}`") for n in names), F.col(text)).mapInArrow(found, schema)


def masked_text(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join(out) + text[done:]
