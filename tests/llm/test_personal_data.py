"""Personal data: strict formats against plain expressions, and learned decisions on looser ones."""

from __future__ import annotations

import hashlib
import re

from commerce_marts.llm import common, personal_data

# Made up for the test; nobody is reached under these.
ODD = [None, "", "a@b.com@c.org x@y@z.de @q.fr", "1.2.3.4.5.6.7.8 256.1.1.1 007.008.009.010", "4111 1111 1111 1111 4111-1111-1111-1112",
       "+1 (999) 555-0100, +12 3, ++49 30 5550 1000.", "é🙂 mail someone@mail.example.com", "1" * 3000 + ".1", "a" * 3000, "@" * 500, "+1((((" * 300]


def plain(text: str | None) -> list[tuple[int, int, str]]:
    text, digits, found = text or "", lambda s: re.sub("[^0-9]", "", s), []

    def luhn(s):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(s))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    for order, (kind, pattern, valid) in enumerate(rules):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if valid(m[0])]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_strict_formats_equal_plain_expressions(spark, small):
    texts = ODD + [r["text"] for r in common.documents(spark, small).collect()]
    model = personal_data.SpanClassifier({})
    for text in texts:
        assert [s for s in model.spans(text) if s[2] in personal_data.STRICT] == plain(text)


def test_digests_of_the_whole_table(spark, small):
    texts = {r["doc_id"]: r["text"] for r in common.documents(spark, small).collect()}
    got = personal_data.document_personal_data(spark, small).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = plain(texts[r["doc_id"]])
        written = ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
        assert r["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in personal_data.STRICT] == [sum(s[2] == k for s in spans) for k in personal_data.STRICT]


def test_looser_kinds_are_decided_by_trusted_votes(spark):
    # Names, numbers and accounts are made up for the test.
    good = ["Please call 555 010 9876 today", "Dear Mary Miller, thank you", "iban DE89 3704 0044 0532 0130 00 please", "my ssn 123-45-6789 is"]
    bad = ["see version 555 010 9876 today", "the Old Harbour was", "code DE88 3704 0044 0532 0130 00 please", "part 900-00-6789 is"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate((good + bad) * 20 + [None, ""])], "doc_id int, text string, personal string")
    model = personal_data.learn_spans(docs)
    found = {r["doc_id"]: [s["kind"] for s in r["personal"]] for r in personal_data.find_personal_data(docs, model).collect()}
    assert [found[i] for i in range(4)] == [["local_phone"], ["person"], ["account"], ["national_id"]]
    assert [found[i] for i in (4, 5, 6, 7, 160, 161)] == [[]] * 6


def test_estimated_trust_follows_agreement():
    # The context agrees with the other two labelers; the gazetteer contradicts them half of the time.
    seen = {("account", (1, 1, 1), (0, 0, 1)): 500, ("account", (1, -1, 1), (0, 0, 1)): 500,
            ("account", (-1, 1, -1), (0, 0, 1)): 500, ("account", (-1, -1, -1), (0, 0, 1)): 500}
    trust = personal_data.SpanClassifier(seen).trust["account"]
    assert trust[:, 0].min() > 0.9 and trust[:, 2].min() > 0.9 and trust[:, 1].max() < 0.7


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert personal_data.find_personal_data(none, personal_data.learn_spans(none)).count() == 0
