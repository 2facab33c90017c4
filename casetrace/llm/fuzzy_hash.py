"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last few bytes cuts a text wherever it hits a trigger value, so an edit
moves only the cuts near it. Each piece gives one character of the signature. The block size sets
how many bytes a piece has on average; a fingerprint holds the signatures for one block size and
for twice that, so that texts of similar length share a block size. Likeness is the edit distance
of such signatures.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrace.llm.tables import keep, map_rows

#: Characters of a signature that a block size aims at, bytes that the rolling hash sees, and the smallest block.
LENGTH, WINDOW, SMALLEST = 64, 7, 3
#: Signatures are alike only if they share a run of so many characters (or one is shorter).
SHARED_RUN = 7
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the last WINDOW bytes at each place."""
    mixed = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(2654435761)
    mixed ^= mixed >> np.uint32(15)
    total = mixed.copy()
    for back in range(1, min(WINDOW, len(data))):
        total[back:] += mixed[:-back] * np.uint32(pow(31, back))
    return total ^ (total >> np.uint32(16))


def _signature(data: bytes, rolling: np.ndarray, block: int) -> str:
    cuts = (np.flatnonzero(rolling % np.uint32(block) == block - 1) + 1).tolist()
    ends = cuts if cuts and cuts[-1] == len(data) else [*cuts, len(data)]
    starts = [0, *ends[:-1]]
    return "".join(ALPHABET[zlib.crc32(data[a:b]) & 63] for a, b in zip(starts, ends, strict=True))


def fuzzy_hash(text: str) -> str:
    """The fingerprint of a text: block size, signature, signature for twice that block size."""
    data = text.encode()
    if not data:
        return f"{SMALLEST}::"
    rolling = _rolling(np.frombuffer(data, np.uint8))
    block = SMALLEST
    while block * LENGTH < len(data):
        block *= 2
    signature = _signature(data, rolling, block)
    while len(signature) < LENGTH // 2 and block > SMALLEST:
        block //= 2
        signature = _signature(data, rolling, block)
    return f"{block}:{signature}:{_signature(data, rolling, 2 * block)}"


def _common(a: str, b: str) -> int:
    """Length of the longest common subsequence, one bit for each character of ``a``."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    free = every = (1 << len(a)) - 1
    for c in b:
        hit = free & places.get(c, 0)
        free = (free + hit | free - hit) & every
    return len(a) - free.bit_count()


def _alike(a: str, b: str) -> float:
    if a == b:
        return 1.0
    run = min(SHARED_RUN, len(a), len(b))
    if not run or not {a[i : i + run] for i in range(len(a) - run + 1)} & {b[i : i + run] for i in range(len(b) - run + 1)}:
        return 0.0
    return 2 * _common(a, b) / (len(a) + len(b))


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1: one less the share of characters to edit.

    Edits insert or delete a character. Fingerprints without a common block size have likeness 0.
    """
    block, *signatures = one.split(":")
    other_block, *others = other.split(":")
    mine = dict(zip((int(block), 2 * int(block)), signatures, strict=True))
    theirs = dict(zip((int(other_block), 2 * int(other_block)), others, strict=True))
    return max((_alike(mine[b], theirs[b]) for b in mine.keys() & theirs.keys()), default=0.0)


def compare_with_next(text: str, following: str, print_of: str, print_of_next: str) -> tuple:
    """Fingerprint an edit of ``text`` whose last quarter is taken from the ``following`` text."""
    quarter = len(text) // 4
    edited = text[: len(text) - quarter] + following[:quarter]
    edited_print = fuzzy_hash(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return len(text), digest, print_of, edited_print, likeness(print_of, edited_print), likeness(print_of, print_of_next)


_FIELDS = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
_SCHEMA = f"doc_id long, {_FIELDS}, edge string, text string"


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document of a sorted partition with the next one.

    The first and the last document come out with their text, as their other neighbour is elsewhere.
    """
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.string(), pa.string()]
    names = [field.split()[0] for field in _SCHEMA.split(", ")]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*rows, strict=True), types, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], names=names)

    before = None
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True):
                current = (doc_id, text or "", fuzzy_hash(text or ""))
                if before:
                    rows.append((before[0], *compare_with_next(before[1], current[1], before[2], current[2]), None, None))
                else:
                    rows.append((doc_id, *[None] * 6, "first", current[1]))
                before = current
            yield pack(rows)
    if before:
        yield pack([(before[0], *[None] * 6, "last", before[1])])


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and an edit of it that takes its last quarter from the next one.

    The next document is that with the next higher doc_id; after the last comes the first. Returns
    one row for each row of ``docs``: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (see ``likeness``).

    A null text counts as empty. Rows without a doc_id come first; rows with equal doc_ids are in
    order of their texts. A lone document is its own next one. Other columns are not read.

    Texts are shuffled once, into sorted ranges. Only the first and last text of each range travel
    again, to be compared across ranges.
    """
    ranges = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    compared = keep(ranges.mapInArrow(_neighbours, _SCHEMA), "fingerprints")
    inner = compared.where("edge is null").drop("edge", "text")
    # two rows for each range, in order: its first and its last document
    order = Window.orderBy("doc_id", "text", F.expr("edge = 'last'"))
    edges = compared.where("edge is not null").select(
        "doc_id",
        "text",
        "edge",
        F.coalesce(F.lead("text").over(order), F.first("text").over(order)).alias("following"),
    )

    def start():
        def row(doc_id: int, text: str, following: str) -> tuple:
            return doc_id, *compare_with_next(text, following, fuzzy_hash(text), fuzzy_hash(following))

        return row

    outer = map_rows(edges.where("edge = 'last'").drop("edge"), start, f"doc_id long, {_FIELDS}")
    return inner.union(outer)
