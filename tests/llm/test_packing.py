import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from casetrace.llm.packing import default_tokenizer, load_tokenizer, pack, plan_packing


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_match_the_original_tokenizer():
    made, mine, other = random.Random(7), load_tokenizer(default_tokenizer()), tokenizer()
    parts = ["a", "B", " ", "  ", "\n", "\t", "'s", "'LL", "é", "²", "中", "̀", "-", " ", "<|endoftext|>", "<|endof", "\x00", "\x1c"]
    texts = ["".join(made.choices(parts, k=made.randint(0, 14))) for _ in range(5000)]
    texts += ["a" + " " * 99_999 + "b", "a" + " " * 3_000_000 + "b <|endoftext|>", "\n" * 1_200_000]
    for text in texts:
        assert mine(text).tolist() == other.encode(text, add_special_tokens=False).ids, repr(text[:50])


def test_plans_place_every_length_and_waste_little():
    made = random.Random(9)
    plans = [({5: 7, 3: 2, 9: 1}, 10), ({2048: 5}, 2048), ({1: 100_000}, 2048), ({1100: 1000}, 2048), ({}, 2048)]
    plans.append((dict(Counter(min(2048, int(made.lognormvariate(5.5, 1.2)) + 1) for _ in range(50_000))), 2048))
    for counts, capacity in plans:
        placed, fill = Counter(), Counter()
        for length, first, each, count, sequence, offset in plan_packing(counts, capacity):
            assert first == placed[length]
            placed[length] += count
            for n in range(count):
                fill[sequence + n // each] += length
        assert placed == Counter(counts) and max(fill.values(), default=0) <= capacity
    assert len(fill) <= 1.01 * sum(n * c for n, c in counts.items()) / 2048 + 1


def check_sequences(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_documents_fill_sequences(documents_of):
    made, other = random.Random(10), tokenizer()
    texts = ["".join(made.choices("ab cd\nefé", k=made.randint(0, 900))) for _ in range(300)]
    found = pack(documents_of(texts), default_tokenizer(), capacity=128).collect()
    check_sequences(found, 128)
    pieces = defaultdict(list)
    for r in sorted(found, key=lambda r: r.piece):
        pieces[r.doc_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*other.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert sum(r.length for r in pieces[i]) == len(ids)
        assert all(r.length == 128 for r in pieces[i][1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces[i])


def test_odd_rows(odd_documents, no_documents):
    found = pack(odd_documents, default_tokenizer()).collect()
    check_sequences(found, 2048)
    assert Counter(r.doc_id for r in found if r.piece == 0) == Counter([1, 1, 2, 3, 4, 5, 6, 7, None, None])
    assert [r.length for r in found if r.doc_id in (2, 3)] == [1, 1]
    assert pack(no_documents, default_tokenizer()).count() == 0
