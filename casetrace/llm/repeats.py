"""Passages that several documents share, found by content-defined chunking.

A gear hash rolls over each text; a chunk ends wherever the hash is the smallest nearby. Cuts depend
only on the bytes around them, so a shared passage is cut alike wherever it stands and an insertion
shifts nothing beyond the next cuts. Chunks with equal digests are copies.

Chunks end somewhere inside a shared passage, so they only show where to look. Around each copied
chunk, every run of LEAST_WORDS words is compared with those of the other documents. This gives the
words at which a passage really begins and ends.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrace.llm.tables import keep, map_rows, spare_disk, temporary_tables

#: Bytes between equal hashes at least, bytes of a chunk at most, and bytes that the hash of a place sees.
SMALLEST, LARGEST, SEEN = 16, 64, 32
#: Words that documents must share in a row.
LEAST_WORDS = 20

#: One random number for each byte value; the hash of a place sums them, doubled at each step.
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)
_WORD = re.compile(rb"\S+")


def _gear_hash(data: np.ndarray) -> np.ndarray:
    """At each place, the sum of the gear numbers of the last 32 bytes, each shifted by its age."""
    total = GEAR[data]
    for span in (1, 2, 4, 8, 16):
        total[span:] += total[:-span] << np.uint32(span)
    return total


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of a text: of any LARGEST places in a row, that with the smallest hash.

    Equal hashes closer than SMALLEST count once, so that one word over and over gives equal chunks.
    """
    hashes = _gear_hash(np.frombuffer(data, np.uint8))
    least = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(data), dtype=np.uint64)
    span = 1
    while span < LARGEST and span < len(least):
        least = np.minimum(least[span:], least[:-span])
        span *= 2
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    places = places[np.flatnonzero(np.diff(places, prepend=-1))]
    ends, last, before = [], 0, -1
    for place, value in zip((places + 1).tolist(), hashes[places].tolist(), strict=True):
        if place > last and (value != before or place - last >= SMALLEST):
            ends.append(place)
            last, before = place, value
    return ends if last == len(data) else [*ends, len(data)]


def chunk_texts(docs: DataFrame) -> DataFrame:
    """Cut every whole text: doc_id, start, end (bytes) and digest of each chunk.

    The digest covers the SEEN bytes before the chunk, too; else short chunks would be alike by chance.
    """

    def start() -> Callable[..., tuple]:
        def row(doc_id: int, text: bytes | None) -> tuple:
            ends = cut_points(text) if text else []
            return doc_id, [(a, b, _digest(text[max(0, a - SEEN) : b])) for a, b in zip([0, *ends], ends, strict=False)]

        return row

    rows = map_rows(docs, start, "doc_id long, chunks array<struct<start: int, end: int, digest: long>>")
    return rows.selectExpr("doc_id", "inline(chunks)")


def _digest(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def _words(text: bytes) -> tuple[list[int], list[int]]:
    """Starts and ends of the words; what runs on without a space is cut like a text."""
    spans = [m.span() for m in _WORD.finditer(text)]
    if any(b - a > LARGEST for a, b in spans):
        cuts = cut_points(text)
        pieces = []
        for a, b in spans:
            inner = cuts[bisect_right(cuts, a) : bisect_left(cuts, b)] if b - a > LARGEST else []
            pieces += zip([a, *inner], [*inner, b], strict=True)
        spans = pieces
    return [a for a, _ in spans], [b for _, b in spans]


def word_runs(text: bytes, copied: list[tuple[int, int]], count: int) -> list[tuple[int, int, int, int]]:
    """Runs of ``count`` words near copied chunks: number of the first word, start, end and digest.

    A shared passage begins at most SEEN + 2 * LARGEST bytes before its first copied chunk, and ends
    at most 2 * LARGEST bytes after its last one.
    """
    starts, ends = _words(text)
    runs, done = [], 0
    for start, end in sorted(copied):
        first = max(done, bisect_left(starts, start - SEEN - 2 * LARGEST))
        done = max(done, bisect_right(ends, end + 2 * LARGEST) - count + 1)
        runs += [(i, starts[i], ends[i + count - 1], _digest(text[starts[i] : ends[i + count - 1]])) for i in range(first, done)]
    return runs


def find_word_runs(docs: DataFrame, copied: DataFrame, count: int) -> DataFrame:
    """The ``word_runs`` of each document near its chunks in ``copied`` (doc_id, start, end).

    Ends become lengths, which take less room in tables and shuffles.
    """

    def start() -> Callable[..., tuple]:
        return lambda doc_id, text, chunks: (doc_id, word_runs(text, [(c["start"], c["end"]) for c in chunks], count))

    chunks = copied.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("chunks"))
    texts = docs.where("text is not null").join(chunks, "doc_id").select("doc_id", "text", "chunks")
    rows = map_rows(texts, start, "doc_id long, runs array<struct<word: int, start: int, end: int, digest: long>>")
    return rows.selectExpr("doc_id", "inline(runs)").selectExpr("doc_id", "word", "start", "end - start as length", "digest")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find passages that occur in more than one document.

    Returns one row for each occurrence of a passage: doc_id, start and end (bytes of the UTF-8
    text), words, first_doc_id and is_first. A passage begins and ends with a word. Each
    ``least_words`` words in a row that another document has, too, belong to one; where they
    overlap, they are one passage. ``first_doc_id`` is the smallest doc_id that holds its first
    ``least_words`` words. ``is_first`` tells that no part of the passage stands anywhere before.

    A passage is found if it holds a whole chunk, which can fail only for some of less than 200 bytes.

    Documents that share nothing return no row, nor do null and empty texts and rows without a
    doc_id. Rows with the same doc_id count as one document. Other columns are not read.
    """
    docs = docs.where("doc_id is not null").selectExpr("doc_id", "cast(text as binary) as text")
    holders = (F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
    with spare_disk(docs.sparkSession), temporary_tables(docs.sparkSession) as keep_for_now:
        with temporary_tables(docs.sparkSession) as keep_copied:
            with temporary_tables(docs.sparkSession) as keep_briefly:
                chunks = keep_briefly(chunk_texts(docs), "chunks")
                copies = chunks.groupBy("digest").agg(*holders).where("last > first_doc_id").select("digest")
                # plain tables, so that the join can split a very common chunk
                copied = chunks.join(keep_briefly(copies, "copies"), "digest").select("doc_id", "start", "end")
                copied = keep_copied(copied, "copied")
            runs = keep_for_now(find_word_runs(docs, copied, least_words), "runs")
        first = F.min(F.struct("doc_id", "start")).alias("first")
        copies = runs.groupBy("digest").agg(first, F.max("doc_id").alias("last")).where("last > first.doc_id")
        copies = keep_for_now(copies.selectExpr("digest", "first.doc_id as first_doc_id", "first.start as first_start"), "copies")
        is_first = (F.col("first_doc_id") == F.col("doc_id")) & (F.col("first_start") == F.col("start"))
        shared = runs.join(copies, "digest").select("doc_id", "word", "start", "length", "first_doc_id", is_first.alias("is_first"))
        shared = keep(shared, "shared")
    order = Window.partitionBy("doc_id").orderBy("word", "length")
    begins = F.coalesce(F.lag("word").over(order) + least_words <= F.col("word"), F.lit(True))
    passage = F.sum(begins.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        shared.withColumn("passage", passage)
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max(F.col("start") + F.col("length")).alias("end"),
            (F.max("word") - F.min("word") + least_words).cast("long").alias("words"),
            F.min_by("first_doc_id", "start").alias("first_doc_id"),
            F.bool_and("is_first").alias("is_first"),
        )
        .drop("passage")
    )
