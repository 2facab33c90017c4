import random
import re

from casetrace.llm.licenses import NOTICES, PHRASES, license_scanner, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_places(text):
    """Every place where the words of a phrase stand one after another."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    found = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(found)


def test_phrases_match_a_plain_search():
    made, scan = random.Random(11), license_scanner()
    parts = ["GNU", "general", "public", "License", "apache", "CC", "by", "mit", "é", "x1", "by2", "İ"]
    for _ in range(5000):
        text = "".join(made.choice(parts) + made.choice([" ", ", ", "-", "\n", "", "_"]) for _ in range(made.randint(0, 30)))
        words, places, _ = scan(text.encode())
        assert (words, sorted(places)) == plain_places(text), text


def test_notices_are_found_in_spite_of_errors():
    made, scan = random.Random(12), license_scanner()
    for notice, label in NOTICES.items():
        for errors in range(len(notice) // 12 + 1):
            letters = list(notice)
            for at in made.sample([i for i, c in enumerate(notice) if c != " " and 0 < i < len(notice) - 1], errors):
                letters[at] = "q"
            text = f"Some words before. {''.join(letters).title()}, and some after".encode()
            found = {(word, label) for word, *_, label in scan(text)[2]}
            assert (3, label) in found, (notice, errors)
    assert scan(b"Permission to speak was hereby granted to the mid lice")[2] == []


def test_odd_rows(odd_documents, no_documents, documents_of):
    found = {r.doc_id: r for r in scan_licenses(odd_documents).collect() if r.doc_id}
    assert {i: r.n_words for i, r in found.items()} == {1: 12, 2: 0, 3: 0, 4: 0, 5: 2, 6: 60_000, 7: 1}
    assert not any(r.phrases or r.notices for r in found.values())
    assert scan_licenses(no_documents).count() == 0
    (row,) = scan_licenses(documents_of(["mit license " * 30_000])).collect()
    assert len(row.phrases) == 30_000 and row.phrases[-1].word == 59_998
