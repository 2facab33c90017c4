"""Packing tokenized documents into as few fixed-length training sequences as possible.

Lengths are whole numbers up to the sequence length, so a corpus of any size has a small table of
lengths and their counts. The packing is planned on that table, then carried out by numbering the
documents of each length. The plan follows the linear grouping scheme:

1. Large lengths go, in order, into groups with equally many documents; within a group all are
   rounded up to the largest.
2. The few rounded lengths are combined into configurations that fill a sequence.
3. The documents take the places of their groups, which leaves gaps.
4. Small documents go, longest first, into the tightest gap that takes them.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casetrace.llm.tables import keep, map_rows

#: Groups of large lengths, and the share of a sequence from which a length is large.
GROUPS = 400
LARGE = 1 / 8
#: Documents of one length are numbered in so many portions, since one length may be very common.
PORTIONS = 256

#: How byte-level BPE splits a text before merging. White space before the end is one piece.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

Placement = tuple[int, int, int, int, int, int]


#: White space that is too long for the fast tokenizer, which keeps a note of each character of it.
_LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")


def load_tokenizer(path: str) -> Callable[[str], np.ndarray]:
    """Encode texts as the byte-level BPE tokenizer in a file of the ``tokenizers`` library does.

    Its vocabulary goes to a library that finds the same ids in a third of the time. Texts that hold a
    very long run of white space are left to the original.
    """
    original = Tokenizer.from_file(path)
    # the file writes bytes as characters: visible ones as they are, the others in order from 256 on
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token.content: i for i, token in original.get_added_tokens_decoder().items()}
    vocabulary = original.get_vocab(with_added_tokens=False).items()
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary if token not in special}
    fast = tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        if _LONG_SPACE.search(text):
            return np.array(original.encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, allowed_special="all")

    return encode


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_token: int = 0) -> DataFrame:
    """Tokenize every whole text, add ``end_token``, and cut what exceeds ``capacity``.

    All pieces of a cut document but the first are full. Returns doc_id, piece, start, length and
    ids_crc32 (of the ids as little-endian 32-bit numbers). A null text counts as empty.
    """

    def start() -> Callable[..., tuple]:
        encode = load_tokenizer(tokenizer_path)

        def row(doc_id: int, text: str | None) -> tuple:
            ids = np.append(encode(text or ""), end_token).astype("<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            return doc_id, [
                {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
                for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
            ]

        return row

    piece = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
    return map_rows(docs.select("doc_id", "text"), start, f"doc_id long, pieces {piece}").selectExpr("doc_id", "inline(pieces)")


def _groups(counts: dict[int, int], groups: int) -> tuple[list[int], list[list[list[int]]]]:
    """Cut lengths, longest first, into groups of equal cardinality: largest lengths and members."""
    total = sum(counts.values())
    size = -(-total // groups) if total else 1
    sizes, members, room = [], [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                sizes.append(length)
                members.append([])
                room = size
            take = min(left, room)
            members[-1].append([length, take])
            left, room = left - take, room - take
    return sizes, members


def _fullest(sizes: list[int], left: list[int], capacity: int) -> Counter:
    """The configuration that holds the largest size left and then wastes least."""
    first = next(i for i, n in enumerate(left) if n)
    reach, steps, room = 1, [], capacity - sizes[first]
    within = (1 << room + 1) - 1
    for i in range(first, len(sizes)):
        if sizes[i] <= room:
            for _ in range(min(left[i] - (i == first), room // sizes[i])):
                steps.append((i, reach))
                reach |= reach << sizes[i] & within
        if reach >> room & 1:
            break
    filled, chosen = reach.bit_length() - 1, Counter([first])
    for i, before in reversed(steps):
        if not before >> filled & 1:
            chosen[i] += 1
            filled -= sizes[i]
    return chosen


def plan_packing(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[Placement]:
    """Place counted lengths into sequences.

    Returns placements (length, first, each, count, sequence, offset): documents of that length
    numbered from ``first``, ``count`` in all, go to the sequences from ``sequence`` on, ``each``
    side by side in one sequence from ``offset``.
    """
    plan: list[Placement] = []
    used: Counter = Counter()
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by space left: first sequence, how many
    sequences = 0

    def place(length: int, each: int, count: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], each, count, sequence, offset))
        used[length] += count

    sizes, members = _groups({n: c for n, c in counts.items() if n > capacity * LARGE and c}, groups)
    left = [sum(c for _, c in m) for m in members]
    while any(left):
        chosen = _fullest(sizes, left, capacity)
        many = min(left[i] // n for i, n in chosen.items())
        slots = [i for i, n in chosen.items() for _ in range(n)]
        for i in slots:
            left[i] -= many
        # each slot takes the next documents of its group; a run ends where one of their lengths does
        taken = []
        for i in slots:
            need, slot = many, []
            while need:
                length, have = members[i][0]
                take = min(need, have)
                slot.append([length, take])
                need -= take
                members[i][0][1] -= take
                if have == take:
                    members[i].pop(0)
            taken.append(slot)
        while many:
            run, offset = min(slot[0][1] for slot in taken), 0
            for slot in taken:
                place(slot[0][0], 1, run, sequences, offset)
                offset += slot[0][0]
                slot[0][1] -= run
                if not slot[0][1]:
                    slot.pop(0)
            gaps[capacity - offset].append((sequences, run))
            sequences, many = sequences + run, many - run

    spaces = sorted(space for space in gaps if space)
    for length in sorted((n for n, c in counts.items() if n <= capacity * LARGE and c), reverse=True):
        need = counts[length]
        while need:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                new = -(-need // (capacity // length))
                gaps[capacity].append((sequences, new))
                sequences += new
                spaces.append(capacity)
            space = spaces[at]
            first, run = gaps[space].pop()
            if not gaps[space]:
                del gaps[space], spaces[at]
            each = min(space // length, need)
            fill = min(run, need // each)
            place(length, each, each * fill, first, capacity - space)
            need -= each * fill
            for rest, sequence, many in ((space - each * length, first, fill), (space, first + fill, run - fill)):
                if rest and many:
                    if rest not in gaps:
                        spaces.insert(bisect_left(spaces, rest), rest)
                    gaps[rest].append((sequence, many))
    return plan


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_token: int = 0) -> DataFrame:
    """Tokenize documents and place them into sequences of at most ``capacity`` tokens.

    Returns the rows of ``token_pieces`` with sequence_id and offset; the pieces of a sequence
    follow each other without gaps. Every row of ``docs`` is placed, repeated rows, null texts
    (just the end token) and rows without a doc_id included. Other columns are not read.

    Only the counts by length, at most ``capacity`` of them, reach the driver. The plan sent back
    has some rows for each length, however many documents there are.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer_path, capacity, end_token)
    portion = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PORTIONS))
    pieces = keep(pieces.withColumn("portion", portion), "pieces")

    portions = pieces.groupBy("length", "portion").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("portion").rowsBetween(Window.unboundedPreceding, -1)
    offsets = portions.select("length", "portion", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "portion").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("row", F.row_number().over(within) - 1).join(offsets, ["length", "portion"])
    numbered = numbered.withColumn("number", F.col("before") + F.col("row")).drop("portion", "before", "row")

    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_packing(counts, capacity), "length long, first long, each long, count long, sequence long, place long"
    )
    nth = F.col("number") - F.col("first")
    return (
        numbered.join(F.broadcast(plan), "length")
        .where((nth >= 0) & (nth < F.col("count")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def default_tokenizer() -> str:
    """The byte-level BPE tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
