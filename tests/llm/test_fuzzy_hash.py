import hashlib
import random

from casetrace.llm.fuzzy_hash import fingerprint_edits, fuzzy_hash, likeness


def prose(seed, words):
    made = random.Random(seed)
    return " ".join("".join(made.choices("aeiobdgklmnrstü", k=made.randint(2, 9))) for _ in range(words))


def test_likeness_follows_the_edits():
    for words in (150, 1000, 10_000):
        text, other = prose(words, words), prose(f"other {words}", words)
        edited = text[: len(text) // 2] + " a few new words " + text[len(text) // 2 :]
        assert likeness(fuzzy_hash(text), fuzzy_hash(text)) == 1.0
        assert likeness(fuzzy_hash(text), fuzzy_hash(edited)) > 0.8
        assert likeness(fuzzy_hash(text), fuzzy_hash(other)) < 0.4
    assert likeness(fuzzy_hash("a" * 10), fuzzy_hash(prose(1, 5000))) == 0.0


def test_repeated_lines_count_over_the_whole_text():
    line, other = prose("line", 12) + "\n", prose("other line 1", 12) + "\n"
    text, opening = fuzzy_hash(line * 1000), fuzzy_hash(line * 100 + other * 900)  # made-up junk
    assert likeness(text, fuzzy_hash(line * 990)) > 0.95
    assert likeness(text, opening) < 0.3


def test_each_document_meets_the_next(spark, documents_of):
    texts = [prose(i, i * 5) for i in range(60)]
    found = {r.doc_id: r for r in fingerprint_edits(documents_of(texts).repartition(7)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        following, quarter = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == fuzzy_hash(text) and found[i].edited_fingerprint == fuzzy_hash(edited)
        assert found[i].near_edited == likeness(fuzzy_hash(text), fuzzy_hash(edited))
        assert found[i].near_next == likeness(fuzzy_hash(text), fuzzy_hash(following))


def test_odd_rows(odd_documents, no_documents, documents_of):
    found = fingerprint_edits(odd_documents).collect()
    assert len(found) == 10 and all(0 <= r.near_next <= 1 for r in found)
    assert fingerprint_edits(no_documents).count() == 0
    (alone,) = fingerprint_edits(documents_of(["just one text"])).collect()
    assert alone.near_next == 1.0
