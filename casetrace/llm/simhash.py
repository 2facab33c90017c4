"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

A fingerprint has one bit for each bit of a 64-bit hash: the value that most of the document's
word shingles have there. Documents are linked when few bits of their fingerprints differ.

Links are found without comparing everything with everything. Two fingerprints that differ in at
most three bits differ in at most one bit of one half. The words of a Hamming code of 31 bits
are the anchors of a half: every value lies within one bit of exactly one of them (the covering
radius). Each fingerprint goes to all anchors within the radius plus one bit, so it meets the
nearest anchor of any value one bit away. Fingerprints are compared only at the anchors they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from casetrace.llm.components import star_components
from casetrace.llm.tables import keep

#: At most as many fingerprints of one anchor are held together; larger anchors are split.
BLOCK = 1024
#: Bits of the anchor code, and the parity checks of its words.
CODE_BITS = 31
CHECKS = [sum(1 << (i - 1) for i in range(1, CODE_BITS + 1) if i >> k & 1) for k in range(5)]

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64, count)
    ones = np.zeros((8, 8), np.int64)
    for start in range(0, count, 255 * 256):
        # eight one-byte counters in each 64-bit lane hold the sums of up to 255 hashes
        lanes = (hashes[start : start + 255 * 256] >> _SHIFTS) & _LANES
        sums = np.add.reduceat(lanes, np.arange(0, lanes.shape[1], 255), axis=1)
        ones += sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    bits = (2 * ones.T > count).ravel()
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text; a null text counts as empty."""

    @F.pandas_udf(LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or b"", shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _anchors(half: Column) -> Column:
    """Code words within two bits of a 31-bit value, the nearest one first."""
    syndrome = sum(((F.bit_count(half.bitwiseAND(F.lit(m))) % 2) * (1 << k) for k, m in enumerate(CHECKS)), F.lit(0))
    one = F.lit(1).cast("long")

    def flip(position: Column) -> Column:
        return F.when(position == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", one, position - 1))

    pairs = F.filter(F.sequence(F.lit(1), F.lit(CODE_BITS)), lambda i: (i < i.bitwiseXOR(syndrome)) & (syndrome != 0))
    others = F.transform(pairs, lambda i: half.bitwiseXOR(flip(i)).bitwiseXOR(flip(i.bitwiseXOR(syndrome))))
    return F.concat(F.array(half.bitwiseXOR(flip(syndrome))), others)


def _placements(prints: DataFrame) -> DataFrame:
    """One row for each fingerprint and anchor in reach; ``home`` marks the nearest anchor."""
    value = F.col("fingerprint")
    low = value.bitwiseAND(F.lit((1 << CODE_BITS) - 1))
    high = F.shiftrightunsigned(value, 64 - CODE_BITS)
    halves = F.array(
        *(F.struct(F.lit(k).alias("part"), _anchors(half).alias("anchors")) for k, half in enumerate((low, high)))
    )
    return (
        prints.select("fingerprint", "node", F.explode(halves).alias("half"))
        .select("fingerprint", "node", "half.part", F.posexplode("half.anchors").alias("place", "anchor"))
        .select(
            (F.col("anchor") * 2 + F.col("part")).alias("anchor"), "fingerprint", "node", (F.col("place") == 0).alias("home")
        )
    )


def _cells(placements: DataFrame) -> DataFrame:
    """Give each anchor's fingerprints to cells of bounded size that together hold every pair."""
    sizes = placements.groupBy("anchor").agg(F.count("*").alias("size"), F.max("home").alias("any_home"))
    # "merge": Spark judges a table by the file it comes from and would send these many rows to every machine
    shared = placements.join(sizes.where("size > 1 and any_home").drop("any_home").hint("merge"), "anchor")
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda j: F.struct(F.least(own, j), F.greatest(own, j)))
    return shared.select("anchor", "fingerprint", "node", "home", F.explode(cells).alias("cell")).select(
        "fingerprint", "node", "home", F.xxhash64("anchor", "cell").alias("cell")
    )


def _link_cells(max_distance: int):
    """Compare the fingerprints of each cell; return a spanning forest of the links found."""

    def forest(cell: np.ndarray, home: np.ndarray, prints: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        root = np.arange(len(cell))
        left, step = np.flatnonzero(home), 0
        while len(left):  # compare each fingerprint at its home with the step-th one after it
            step += 1
            left = left[left + step < len(cell)]
            left = left[cell[left] == cell[left + step]]
            near = left[np.bitwise_count((prints[left] ^ prints[left + step]).view(np.uint64)) <= max_distance]
            a, b = root[near], root[near + step]
            while (apart := a != b).any():
                a, b = a[apart], b[apart]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root != (up := root[root])).any():
                    root = up
                a, b = root[a], root[b]
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["node", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "home", "fingerprint", "node")]
            if rest:
                rows = [np.concatenate(pair) for pair in zip(rest, rows, strict=True)]
            whole = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0  # the last cell may go on
            if whole:
                yield forest(*(r[:whole] for r in rows))
            rest = [r[whole:] for r in rows]
        if rest:
            yield forest(*rest)

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row for each row of ``docs``: doc_id, fingerprint (long) and component_id, the
    smallest doc_id that can be reached over links of at most ``max_distance`` bits (0 to 3).

    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows each
    return a row. A row without a doc_id gets the component of its fingerprint, but never names
    one. Other columns of ``docs`` are not read.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3: two halves share three differing bits")
    prints = keep(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    cells = _cells(_placements(groups.where("node is not null")))
    links = (
        cells.repartition("cell")
        .sortWithinPartitions("cell", F.desc("home"))
        .mapInArrow(_link_cells(max_distance), "node long, root long")
    )
    named = groups.join(star_components(links).hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    named = keep(named, "groups")  # a plain table, so that the join can split a very common fingerprint
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
