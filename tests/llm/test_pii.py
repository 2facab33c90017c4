import random
import re

import numpy as np
from pyspark.sql import functions as F

from casetrace.llm.pii import KINDS, accepted, propose_spans, redact, strict_spans, train_span_classifier

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(text):
    digits = [int(c) for c in re.sub("[^0-9]", "", text)][::-1]
    return sum(digits[::2]) + sum(sum(map(int, str(2 * d))) for d in digits[1::2])


def size(match):
    return len(re.sub("[^0-9]", "", match[0]))


def plain_spans(text):
    """The strict patterns, straight from the regular expressions."""
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= size(m) <= 19 and luhn(m[0]) % 10 == 0]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= size(m) <= 15]
    return sorted(found)


def test_strict_spans_match_the_patterns():
    made = random.Random(4)
    parts = ["a", "B9", "é", "@", "@", ".", ".", "-", "%", " ", "+", "+4", "(0)", "4111 1111 1111 1111", "255", "1.2.3.4", "0", "7", "\n", "٣"]
    for _ in range(20_000):
        text = "".join(made.choices(parts, k=made.randint(0, 16)))
        assert strict_spans(text) == plain_spans(text), text


def test_long_runs_of_digits_are_read_once():
    assert strict_spans("7" * 2_000_000 + " 10.1.2.3") == [(2_000_001, 1, 2_000_009)]


def found_in(docs):
    proposed = propose_spans(docs)
    chances = train_span_classifier(proposed)
    rows = proposed.select("doc_id", accepted(F.col("spans"), chances).alias("spans")).collect()
    return {r.doc_id: {(KINDS[s.kind], s.start, s.end) for s in r.spans} for r in rows}, chances


def test_training_accepts_likely_spans_and_rejects_others(documents_of):
    """The people, addresses and numbers are made up."""
    made = np.random.default_rng(1)
    numbers = made.integers(1000, 9999, (160, 4)).tolist()
    texts = [f"Please call our phone {a % 900 + 100} {b % 900 + 100} {c} today" for a, b, c, _ in numbers[:80]]
    texts += ["See order " + " ".join(map(str, four)) for four in numbers[80:]]
    texts += ["write an email to jo.doe(at)mail(dot)com", "meet Jo at noon dot", "mail a.b@c.org now"]
    found, _ = found_in(documents_of(texts))
    assert sum(any(kind == "phone" for kind, *_ in found[i]) for i in range(80)) == 80
    assert sum(bool(found[i]) for i in range(80, 160)) <= 16  # about one in ten passes the card's checksum
    assert found[160] == {("email", 18, 40)} and found[161] == set() and found[162] == {("email", 5, 14)}


def test_redaction_and_odd_rows(spark, odd_documents, no_documents, documents_of):
    found, chances = found_in(odd_documents)
    assert len(found) == 8 and not any(found.values())
    assert propose_spans(no_documents).count() == 0
    texts = ["Jo: jo@mail.example and 10.1.2.3", "", None, "nothing"]
    rows = documents_of(texts).select(redact(F.col("text"), train_span_classifier(propose_spans(no_documents)))).collect()
    assert [r[0] for r in rows] == ["Jo: <EMAIL> and <IP>", "", None, "nothing"]
