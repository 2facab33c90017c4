"""Personal data in texts, decided by labelers that vote and a classifier trained on their votes.

Strict patterns find what is surely formatted as an email address, IP address, payment card or
phone number; these spans always count. Looser patterns propose more. Each proposed span gets a
vote from a format check, from a gazetteer (known domain endings, card issuers, address blocks,
country codes), and from the words before it. Expectation-maximisation estimates from all votes how
reliable each labeler is. Its verdicts train a logistic regression, which decides on the proposals.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrace.llm.tables import map_rows

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_STRICT = {
    # begins only where a number does, so that a long run of digits is read once
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOOSE = {
    "email": re.compile(r"[\w.+-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[\w-]{1,64} ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z]{2,}"),
    "ip": re.compile(r"(?<![\w.:])[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}(?![\w:])"),
    "card": re.compile(r"(?<![\w-])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![\w-])"),
    "phone": re.compile(r"(?<![\w+(-])(?:00[1-9][0-9]{0,2}[ -])?\(?[0-9]{3,4}\)?[ .-][0-9]{3}[ .-]?[0-9]{3,4}(?![\w-])"),
}
_DIGIT = re.compile("[0-9]")

#: Words before a span that speak for its kind, and words that speak against personal data.
CONTEXT = {
    "email": ("email", "e-mail", "mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "client"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
}
OTHER_NUMBERS = ("version", "isbn", "issn", "order", "invoice", "doi", "rfc", "section", "ticket")
#: Common endings of domains, first digits of card issuers, and country codes of phone numbers.
DOMAIN_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu")
CARD_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
COUNTRY_CODES = ("1", "33", "34", "39", "41", "43", "44", "49", "52", "54", "55", "81", "86", "91")
_WORD = re.compile(r"[a-z-]+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _valid(kind: str, span: str) -> bool:
    digits = _digits(span)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in span.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each ``@``, back over the local part and on over the domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        done = at
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, (done := domain.end())
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, number of kind, end) that the strict patterns and their checks accept."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        for kind, pattern in _STRICT.items():
            number = KINDS.index(kind)
            found += [(m.start(), number, m.end()) for m in pattern.finditer(text) if _valid(kind, m.group())]
    return sorted(found)


def _votes(text: str, start: int, end: int, kind: str) -> tuple[int, int, int]:
    """Votes for (1), against (-1) or neither (0) by format, gazetteer and context."""
    span, before = text[start:end], _WORD.findall(text[max(0, start - 40) : start].lower())[-4:]
    digits = _digits(span)
    if kind == "email":
        form, ending = 1 if "@" in span else 0, re.split(r"\W+|dot", span.lower())[-1]
        known = 1 if ending in DOMAIN_ENDINGS else -1
    elif kind == "ip":
        form, known = 1, -1 if re.match(r"0|127\.|255\.", span) else 1
    elif kind == "card":
        form, known = 1 if _luhn(digits) else -1, 1 if digits.startswith(CARD_ISSUERS) else -1
    else:
        form = 1 if 10 <= len(digits) <= 15 else -1
        known = 1 if digits.startswith(COUNTRY_CODES) and span[0] in "+0" else 0
    context = 1 if any(w in CONTEXT[kind] for w in before) else -1 if any(w in OTHER_NUMBERS for w in before) else 0
    return form, known, context


def proposals(text: str | None) -> list[tuple[int, int, int, bool, int]]:
    """Spans of a text in order of place: (start, number of kind, end, strict, pattern of votes).

    Looser spans that overlap a strict one, or an earlier looser one, are left out.
    """
    if not text:
        return []
    spans = [(*s, True) for s in strict_spans(text)]
    taken = sorted((start, end) for start, _, end, _ in spans)
    loose = []
    for number, kind in enumerate(KINDS):
        if "dot" in text if kind == "email" else _DIGIT.search(text):
            loose += [(m.start(), number, m.end(), False) for m in _LOOSE[kind].finditer(text)]
    starts, ends, done = [start for start, _ in taken], [0, *accumulate((end for _, end in taken), max)], 0
    for span in sorted(loose):
        if span[0] >= max(done, ends[bisect_left(starts, span[2])]):
            spans.append(span)
            done = span[2]
    found = []
    for start, number, end, strict in sorted(spans):
        form, known, context = _votes(text, start, end, KINDS[number])
        found.append((start, number, end, strict, ((number * 3 + form + 1) * 3 + known + 1) * 3 + context + 1))
    return found


def propose_spans(docs: DataFrame) -> DataFrame:
    """All proposals of each whole text: doc_id and spans, one row for each row of ``docs``.

    A null or empty text has no spans. Other columns of ``docs`` are not read.
    """
    fields = ("start", "kind", "end", "strict", "votes")

    def start() -> Callable[..., tuple]:
        return lambda doc_id, text: (doc_id, [dict(zip(fields, p, strict=True)) for p in proposals(text)])

    return map_rows(
        docs.select("doc_id", "text"),
        start,
        "doc_id long, spans array<struct<start: long, kind: int, end: long, strict: boolean, votes: int>>",
    )


def _reliability(votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each pattern of votes stands for personal data, by expectation-maximisation.

    The labelers are taken as independent, given the truth. Majority votes are the first guess.
    """
    belief = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(rounds):
        logs = np.zeros((2, len(votes)))
        for truth, weight in enumerate((count * (1 - belief), count * belief)):
            logs[truth] = np.log(weight.sum() + 1)
            for labeler in votes.T:
                cast = np.array([weight[labeler == v].sum() + 1 for v in (-1, 0, 1)])
                logs[truth] += np.log(cast / cast.sum())[labeler + 1]
        belief = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return belief


def train_span_classifier(spans: DataFrame, steps: int = 25) -> list[float]:
    """Fit the span classifier on all proposals: the chance of personal data by pattern of votes.

    Only the number of proposals with each pattern of votes reaches the driver; there are 27
    patterns for each kind. Patterns that never occur get the model's estimate, too.
    """
    counted = spans.select(F.explode("spans.votes").alias("votes")).groupBy("votes").count().collect()
    codes = np.arange(len(KINDS) * 27)
    count = np.zeros(len(codes))
    for row in counted:
        count[row["votes"]] = row["count"]
    votes = np.stack([codes // 9 % 3 - 1, codes // 3 % 3 - 1, codes % 3 - 1], axis=1)
    kind = codes // 27
    belief = np.concatenate([_reliability(votes[kind == k], count[kind == k]) for k in range(len(KINDS))])
    features = np.concatenate([np.eye(len(KINDS))[kind], votes == 1, votes == -1], axis=1).astype(float)
    weights = np.zeros(features.shape[1])
    for _ in range(steps):  # Newton's method with a small penalty
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (count * (belief - chance)) - 0.1 * weights
        curve = (features.T * (count * chance * (1 - chance))) @ features + 0.1 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return (1 / (1 + np.exp(-features @ weights))).tolist()


def accepted(spans: Column, chances: list[float], least: float = 0.5) -> Column:
    """The strict spans, and those that the classifier gives a chance of at least ``least``."""
    known = F.array(*map(F.lit, chances))
    return F.filter(spans, lambda s: s["strict"] | (F.get(known, s["votes"]) >= least))


def redact(text: Column, chances: list[float], least: float = 0.5) -> Column:
    """Each text with its personal data replaced by the name of the kind, such as ``<EMAIL>``.

    Null stays null. Of overlapping spans, the earliest decides the name and all are removed.
    """

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([_redact_one(t, chances, least) for t in texts], dtype=object)

    return redacted(text)


def _redact_one(text: str | None, chances: list[float], least: float) -> str | None:
    parts, done = [], 0
    for start, kind, end, strict, votes in proposals(text):
        if strict or chances[votes] >= least:
            if start >= done:
                parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
            done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text
