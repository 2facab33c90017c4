import random
from collections import Counter, defaultdict

from casetrace.llm.repeats import cut_points, repeated_passages


def prose(seed, words):
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefghijklmnop", k=made.randint(2, 9))) for _ in range(words))


def test_an_insertion_moves_only_nearby_cuts():
    text = prose(1, 2000).encode()
    chunks = [text[a:b] for a, b in zip([0, *cut_points(text)], cut_points(text))]
    other = text[:5000] + b"inserted" + text[5000:]
    others = {other[a:b] for a, b in zip([0, *cut_points(other)], cut_points(other))}
    assert b"".join(chunks) == text
    assert sum(c not in others for c in chunks) < 12


def test_shared_passages_are_found_wherever_they_stand(documents_of):
    passage = prose("shared", 60)
    texts = [prose(i, 50 + 7 * i) for i in range(40)]
    holders = {3, 11, 12, 30}
    for i in holders:
        cut = 13 * i % len(texts[i])
        texts[i] = f"{texts[i][:cut]} {passage} {texts[i][cut:]}"
    found = repeated_passages(documents_of(texts)).collect()
    assert {r.doc_id for r in found} == holders
    for r in found:
        shared = texts[r.doc_id].encode()[r.start : r.end].decode()
        assert shared in f" {passage} " or passage in shared
        assert r.first_doc_id == 3 and r.is_first == (r.doc_id == 3)


def test_short_passages_are_found_from_end_to_end(documents_of):
    texts, passages = [], []
    for i in range(150):
        passages.append(prose(f"shared {i}", 30))
        texts += [f"{prose(f'{i} {side}', 40)} {passages[i]} {prose(f'{side} {i}', 40)}" for side in "ab"]
    found = {r.doc_id: r for r in repeated_passages(documents_of(texts)).collect()}
    for i, text in enumerate(texts):
        assert text.encode()[found[i].start : found[i].end].decode() == passages[i // 2]
        assert found[i].words == 30


def test_passages_cover_exactly_the_shared_word_runs(documents_of):
    made = random.Random(3)
    pool = [prose(f"pool {i}", made.randint(45, 90)) for i in range(12)]
    texts = []
    for i in range(80):
        parts = [prose(f"own {i} {j}", made.randint(1, 40)) for j in range(3)]
        texts.append(" ".join(x for part in parts for x in (part, made.choice(pool))))
    runs = [{tuple(w[i : i + 20]) for i in range(len(w) - 19)} for w in map(str.split, texts)]
    holders = Counter(run for document in runs for run in document)
    found = defaultdict(set)
    for r in repeated_passages(documents_of(texts)).collect():
        words = texts[r.doc_id].encode()[r.start : r.end].decode().split()
        assert len(words) == r.words
        found[r.doc_id] |= {tuple(words[i : i + 20]) for i in range(len(words) - 19)}
    for i, document in enumerate(runs):
        assert found[i] == {run for run in document if holders[run] > 1}


def test_one_word_over_and_over_is_found_wherever_it_begins(documents_of):
    texts = [f"{prose(i, 30 + i)} {'wolan ' * (60 + i)}{prose(-i, 30)}" for i in range(1, 9)]  # made-up junk
    assert {r.doc_id for r in repeated_passages(documents_of(texts)).collect()} == set(range(8))


def test_odd_rows(odd_documents, no_documents):
    assert repeated_passages(odd_documents).count() == 0  # repeated rows are one document
    assert repeated_passages(no_documents).count() == 0
