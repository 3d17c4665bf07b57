"""Find personal data in texts by expanding anchors.

One Aho-Corasick pass over a text finds short anchors: at-signs, the starts of numbers, URL schemes and words
that announce an identifier.  From each anchor a small parser works out where the value begins and ends and
checks it.  Text without anchors costs nothing more, and no part of a text is parsed twice for one kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "iban", "account")
SPAN = "array<struct<kind:string,start:int,end:int>>"
DIGITS = "0123456789"
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Words that announce an account number, a document number or a secret.
CUES = ("account", "acct", "konto", "cuenta", "compte", "passport", "ssn", "token", "password", "secret", "api_key", "apikey")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+")
_LOGIN = re.compile(r"://[^\s/?#@:\"'<>]+:[^\s/?#@\"'<>]+@[A-Za-z0-9.-]*[A-Za-z0-9]")
_IBAN = re.compile(r"[ \t:=#]{1,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_VALUE = re.compile(r"(?: (?:no|nr|number|id)\b\.?)?[ \t]{0,2}(?:[:=#][ \t]{0,2}|(?<=[ \t]))[\"']?([A-Za-z0-9][A-Za-z0-9_-]{5,})")


def luhn(digits: str) -> bool:
    """Whether a number's last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def is_iban(text: str) -> bool:
    """Whether an account number of the international form has the right check digits."""
    value = text.replace(" ", "")
    return 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


@cache
def anchors() -> ahocorasick.Automaton:
    """All anchors, each with the kind it may begin and its length."""
    found = ahocorasick.Automaton()
    words = {"@": "email", "://": "login"} | {f"+{d}": "phone" for d in DIGITS}
    words |= {f"{a}.{b}": "ip" for a in DIGITS for b in DIGITS}
    words |= {f"{a}{gap}{b}": "card" for a in DIGITS for b in DIGITS for gap in ("", " ", "-")}
    for cue, kind in [("iban", "iban")] + [(c, "account") for c in CUES]:
        words |= {c: kind for c in (cue, cue.capitalize(), cue.upper())}
    for word, kind in words.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at) if start < at else None
    return domain and (start, domain.end(), True)


def _ip(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in DIGITS:
        start -= 1
    found = _DOTTED.match(text, start)
    return found and (start, found.end(), all(p.lstrip("0").rjust(3, "0") <= "255" and len(p.lstrip("0")) < 4 for p in found.group().split(".")))


def _card(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = _NUMBER.match(text, at)
    digits = found.group().replace(" ", "").replace("-", "")
    return at, found.end(), 14 <= len(digits) <= 19 and luhn(digits)


def _phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _PHONE.match(text, at)
    value = found.group().rstrip(" ().-") if found else ""
    return (at, at + len(value), 10 <= sum(c in DIGITS for c in value) <= 15) if len(value) > 3 else None


def _login(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1].isalnum():
        start -= 1
    found = _LOGIN.match(text, at) if start < at else None
    return found and (start, found.end(), True)


def _announced(pattern: re.Pattern, valid):
    def parse(text: str, at: int, free: int, size: int) -> tuple[int, int, bool] | None:
        if at and (text[at - 1].isalnum() or text[at - 1] == "_"):
            return None
        found = pattern.match(text, at + size)
        return found and (*found.span(1), valid(found.group(1)))

    return parse


_FROM_ANCHOR = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "login": _login}
_FROM_CUE = {"iban": _announced(_IBAN, is_iban), "account": _announced(_VALUE, lambda v: sum(c in DIGITS for c in v) > 3)}


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all personal data, by start, then by the order of ``KINDS``."""
    free, out = dict.fromkeys(KINDS, 0), []
    for last, (kind, size) in anchors().iter(text):
        at = last - size + 1
        if at < free[kind]:
            continue
        found = _FROM_ANCHOR[kind](text, at, free[kind]) if kind in _FROM_ANCHOR else _FROM_CUE[kind](text, at, free[kind], size)
        if found:
            start, end, valid = found
            free[kind] = end
            if valid:
                out.append((start, kind, end))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[1])))


def mask(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with each stretch of personal data replaced by its kind, such as ``<EMAIL>``."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def _texts(texts: pa.Array) -> Iterator[str]:
    return (t.as_py() or "" for t in texts)


def personal_spans(text: Column) -> Column:
    """An array of (kind, start, end) in characters, ``end`` exclusive, by start; empty for null and empty texts.

    ``email``, ``ip`` (four parts up to 255), ``card`` (14 to 19 digits with a right check digit) and ``phone``
    (a plus sign and 10 to 15 digits) are found by their form.  ``login`` is a URL with a user name and a
    password, ``iban`` an account number with right check digits after that word, and ``account`` a value with
    four digits or more after a word such as account, passport or token.  Spans of one kind never overlap.
    """
    @F.arrow_udf(SPAN)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for a, k, b in find_spans(t)] for t in _texts(texts)],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return found(text)


def mask_personal_data(text: Column) -> Column:
    """The text with personal data replaced by its kind; null stays null."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else mask(t, find_spans(t)) for t in (x.as_py() for x in texts)], pa.string())

    return masked(text)


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    by_form = KINDS[:4]
    base = F.filter("found", lambda s: s["kind"].isin(*by_form))
    return found.select("doc_id", *map(_count, by_form), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
