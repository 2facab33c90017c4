import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from casetrace.llm import simhash
from casetrace.llm.simhash import near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """The smallest number reachable from each fingerprint, comparing all pairs."""
    values = np.array(prints, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    found = np.arange(len(values))
    while True:
        lower = np.where(near, found[None, :], len(values)).min(axis=1)
        if (lower == found).all():
            return found.tolist()
        found = lower


def test_groups_match_all_pairs(documents_of):
    made = random.Random(3)
    texts = []
    for _ in range(60):
        words = [f"Wörd{made.randint(0, 5000)}" for _ in range(made.randint(1, 400))]
        for _ in range(made.randint(1, 6)):
            copy = list(words)
            copy[made.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    found = {r.doc_id: r for r in near_duplicates(documents_of(texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint & (1 << 64) - 1 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == plain_components(prints)


def test_every_close_pair_meets(spark, monkeypatch):
    """Fingerprints around a few centres, taken directly, in cells small enough to be split."""
    monkeypatch.setattr(simhash, "BLOCK", 16)
    made = random.Random(8)
    prints = []
    for _ in range(40):
        centre = made.getrandbits(64)
        for _ in range(30):
            value = centre
            for bit in made.sample(range(64), made.randint(0, 5)):
                value ^= 1 << bit
            prints.append(value)
    rows = [(i, str(p - (1 << 64) if p >> 63 else p)) for i, p in enumerate(prints)]
    monkeypatch.setattr(simhash, "simhash", lambda text, words: text.cast("long"))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(plain_components(prints)))


def test_odd_rows(odd_documents, no_documents):
    found = near_duplicates(odd_documents).select("doc_id", F.hex("fingerprint").alias("print"), "component_id").collect()
    assert len(found) == 10
    by_id = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert by_id == {1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6, 7: 7}
    assert sorted(r.component_id or 0 for r in found if r.doc_id is None) == [0, 2]
    assert near_duplicates(no_documents).count() == 0


def test_placements_and_groups_are_not_broadcast(documents_of):
    """They have a row or more for each document, however small their files are."""
    docs = documents_of(["one text", "another text"])
    prints = docs.select("doc_id", F.col("doc_id").alias("node"), F.xxhash64("text").alias("fingerprint"))
    cells = simhash._cells(simhash._placements(prints))
    for table in (cells, near_duplicates(docs)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
