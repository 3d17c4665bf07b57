"""Anchor expansion against plain regular expressions. All personal data here is made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from geocover.llm.personal_data import KINDS, document_personal_data, find_spans, is_iban, luhn, mask_personal_data, personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def digits(text):
    return [int(c) for c in text if c in "0123456789"]


def right_check_digit(number):
    doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(number))]
    return sum(doubled) % 10 == 0


VALID = {
    "email": lambda m: True,
    "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
    "card": lambda m: 14 <= len(digits(m)) <= 19 and right_check_digit(digits(m)),
    "phone": lambda m: 10 <= len(digits(m)) <= 15,
}


def by_form(text):
    found = [(m.start(), kind, m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if VALID[kind](m.group())]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def same(text):
    got = [s for s in find_spans(text) if s[1] in PATTERNS]
    assert got == by_form(text), text
    return len(got)


def test_equals_regular_expressions_on_random_texts():
    rng = random.Random(5)
    dense = ["".join(rng.choice("0123456789123  --..@@+()ab_é%") for _ in range(rng.randrange(60))) for _ in range(20000)]
    pieces = ["4111 1111 1111 1111", "10.0.0.255", "1.2.3.256", "a.b@c.d.example", "@", "+1 (017) 555-7713", "+", ".", " ", "ü", "7", "x@y", "\n"]
    joined = ["".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(5000)]
    assert sum(map(same, dense)) > 500 and sum(map(same, joined)) > 5000


def test_odd_and_very_long_texts():
    for text in ("", "@", "a@b", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "0" * 4000 + ".1.1.1", "a" * 200_000 + "@b.cc", "1 " * 100_000, "@" * 50_000):
        same(text)
    assert find_spans("0" * 6000 + ".1.1.1") == [(0, "ip", 6006)]


def test_values_after_cues_and_in_urls():
    text = "see https://ann:pa55@host.example/x or token = \"ab12cd34ef\"; IBAN DE89 3704 0044 0532 0130 00, an accounting2024 of accounts"
    found = {kind: text[a:b] for a, kind, b in find_spans(text)}
    assert found["login"] == "https://ann:pa55@host.example" and found["account"] == "ab12cd34ef"
    assert found["iban"] == "DE89 3704 0044 0532 0130 00" and found["email"] == "pa55@host.example"
    assert not is_iban("DE88 3704 0044 0532 0130 00") and not luhn("4111111111111112")
    assert find_spans("Many accounts hold tokens; the password was long, the account 12 too.") == []


def test_columns(spark, workdir):
    rows = [(1, "Write to a@b.example", "x"), (2, None, "y"), (3, "", None), (4, "é +1 (017) 555-7713", "z"), (4, "é +1 (017) 555-7713", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    got = docs.select("doc_id", personal_spans(F.col("text")).alias("s"), mask_personal_data(F.col("text")).alias("m")).collect()
    assert [(r.doc_id, [tuple(s) for s in r.s], r.m) for r in got] == [
        (1, [("email", 9, 20)], "Write to <EMAIL>"), (2, [], None), (3, [], ""), *[(4, [("phone", 2, 19)], "é <PHONE>")] * 2]
    docs.write.parquet(f"{workdir}/documents.parquet")
    report = document_personal_data(spark, workdir)
    assert {(r.doc_id, r.n_email, r.n_phone, r.spans) for r in report.collect()} == {
        (1, 1, 0, "email:9:20"), (2, 0, 0, ""), (3, 0, 0, ""), (4, 0, 1, "phone:2:19")}
    assert docs.limit(0).select(personal_spans(F.col("text"))).count() == 0
