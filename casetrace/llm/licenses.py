"""License notices in texts, found with a bounded number of typing errors.

Texts are compared as words in lower case. A notice of which at most ``k`` characters differ holds
one of its ``k + 1`` pieces unchanged, so an exact search for all pieces yields every candidate
place. There, a regular expression with at most ``k`` errors decides and gives the span.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import regex
from pyspark.sql import DataFrame

from casetrace.llm.tables import map_rows

#: Phrases that name a license, searched exactly.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices of common licenses, searched with errors.
NOTICES = {
    "licensed under the apache license version 2 0": "notice:apache-2.0",
    "gnu general public license version 2": "notice:gpl-2.0",
    "gnu general public license version 3": "notice:gpl-3.0",
    "gnu lesser general public license": "notice:lgpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "notice:mit",
    "released under the mit license": "notice:mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "notice:bsd",
    "subject to the terms of the mozilla public license": "notice:mpl",
    "licensed under cc by 4 0": "notice:cc-by-4.0",
    "licensed under cc by sa 4 0": "notice:cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "notice:cc-by-nc-4.0",
    "licensed under a creative commons attribution": "notice:cc",
}
#: A notice may have one error for so many characters.
CHARACTERS_PER_ERROR = 12

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


class _Notice:
    def __init__(self, text: str, label: str):
        self.text, self.label, self.errors = text, label, len(text) // CHARACTERS_PER_ERROR
        self.pattern = regex.compile(f"(?b)(?<= )(?:{regex.escape(text)}){{e<={self.errors}}}(?= )")

    def pieces(self) -> list[tuple[str, int]]:
        """The text cut into one more piece than errors allowed, each with its place."""
        cuts = [len(self.text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        return [(self.text[a:b], a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _best(spans: list[tuple]) -> list[tuple]:
    """Of spans that overlap, the one with the fewest errors; of those, the longest."""
    kept: list[tuple] = []
    for span in sorted(spans):
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
        elif (span[3], -span[2]) < (kept[-1][3], -kept[-1][2]):
            kept[-1] = span
    return kept


def _in_words(joined: str, places: list[tuple]) -> list[tuple]:
    """Replace the first item of each place, in ascending order, by the number of its word."""
    numbered, seen, word = [], 0, 0
    for at, *rest in places:
        word, seen = word + joined.count(" ", seen, at), at
        numbered.append((word, *rest))
    return numbered


def license_scanner(
    phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> Callable[[bytes | None], tuple]:
    """A function from a UTF-8 text to its words, phrase places and notice spans.

    It returns the number of words, each phrase as (word, label), and each notice as (word, number
    of words, errors, likeness, label). A null text has no words.
    """
    known = [_Notice(text, label) for text, label in notices.items()]
    seeds = ahocorasick.Automaton()
    for notice in known:
        for piece, place in notice.pieces():
            seeds.add_word(piece, [*seeds.get(piece, []), (notice, place + len(piece) - 1)])
    seeds.make_automaton()
    exact = [(f" {phrase} ", label) for phrase, label in phrases.items()]

    def scan(text: bytes | None) -> tuple:
        words = (text or b"").translate(_WORDS).split()
        joined = f" {b' '.join(words).decode()} "
        places, spans, done = [], [], {}
        for phrase, label in exact:
            at = joined.find(phrase)
            while at >= 0:
                places.append((at, label))
                at = joined.find(phrase, at + 1)
        for end, found in seeds.iter(joined):
            for notice, reach in found:
                low = max(0, end - reach - notice.errors - 1, done.get(notice, 0))
                high = end - reach + len(notice.text) + notice.errors + 1
                if high - low >= len(notice.text) - notice.errors and (m := notice.pattern.search(joined, low, high)):
                    done[notice] = m.end()
                    errors = sum(m.fuzzy_counts)
                    likeness = 1 - errors / len(notice.text)
                    spans.append((m.start() - 1, m.end(), m.group().count(" ") + 1, errors, likeness, notice.label))
        notices_found = [(start, *rest) for start, _, *rest in _best(spans)]
        return len(words), _in_words(joined, sorted(places)), _in_words(joined, notices_found)

    return scan


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Returns for each row of ``docs``: doc_id, n_words, phrases (array of word and label) and
    notices (array of word, number of words, errors, likeness and label), both in order of place.
    ``likeness`` is the share of a notice's characters without an error.
    A null or empty text has no words and empty arrays. Other columns of ``docs`` are not read.
    """

    def start() -> Callable[..., tuple]:
        scan = license_scanner()

        def row(doc_id: int, text: bytes | None) -> tuple:
            words, places, spans = scan(text)
            return (
                doc_id,
                words,
                [{"word": w, "label": x} for w, x in places],
                [{"word": w, "words": n, "errors": e, "likeness": s, "label": x} for w, n, e, s, x in spans],
            )

        return row

    return map_rows(
        docs.selectExpr("doc_id", "cast(text as binary) as text"),
        start,
        "doc_id long, n_words long, phrases array<struct<word: long, label: string>>, "
        "notices array<struct<word: long, words: long, errors: long, likeness: double, label: string>>",
    )
