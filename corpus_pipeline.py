"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with the columns of
``documents``; the last one returns the packed sequences. ``run`` applies the stages in order. Each
result is written as Parquet and read back, so that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrace.llm import language, mixing, packing, pii, simhash
from casetrace.llm.queries import source_schedule
from casetrace.llm.tables import keep, read_table


def _with_ids(docs: DataFrame) -> DataFrame:
    """Give a document without a doc_id one from a hash of its text."""
    return docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are written in a language, and note in ``lang`` which one it is.

    Null texts and those without a letter go. Repeated rows are treated alike. If no document names its
    language, as in an empty table, there is nothing to learn from and ``lang`` stays as it is.
    """
    model = language.learn_languages(docs)
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.withColumn("lang", language.identify(F.col("text"), model)["lang_pred"]) if model.languages else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest doc_id.

    Rows with the same doc_id count as one document.
    """
    docs = _with_ids(docs)
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    first = keep(groups.where("doc_id = component_id").select("doc_id").distinct(), "firsts")
    return docs.join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind; every document stays."""
    chances = pii.train_span_classifier(pii.propose_spans(docs))
    redacted = docs.withColumn("text", pii.redact(F.col("text"), chances))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix asks for, in the order of training.

    Rows with the same doc_id are taken alike.
    """
    docs = _with_ids(docs)
    mix = mixing.mix_sources(docs, source_schedule(docs)).where(F.size("positions") > 0)
    positions = keep(mix.groupBy("doc_id").agg(F.min("positions").alias("positions")), "positions")
    copies = docs.join(positions, "doc_id").select(*docs.columns, F.explode("positions").alias("position of copy"))
    return copies.orderBy("position of copy", "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences of 2048 tokens."""
    return packing.pack(docs, packing.default_tokenizer(), capacity=2048)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name)
    return docs
