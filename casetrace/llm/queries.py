"""Named jobs over a folder of corpus tables: (spark, folder) -> DataFrame.

Each applies one operator with its production parameters to a whole table, and derives the columns
that are easy to store and compare: counts, digests and joined labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrace.llm import (
    filter_audit,
    fuzzy_hash,
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    pii,
    ranking,
    repeats,
    secret_scan,
    simhash,
)
from casetrace.llm.tables import keep, read_table

#: Weights of the sources in the mix, by name, from the first source on and then over again.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: One in so many vectors is also a query.
QUERY_STEP = 20


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a passage that several documents share."""
    return repeats.repeated_passages(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of each vector whose vec_id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), count=20)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _joined(spans: Column, kinds: Sequence[str] = pii.KINDS) -> Column:
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document.

    The counts and ``base_sha256`` cover the strictly formatted spans; ``spans`` lists these and
    those that the trained classifier accepts.
    """
    found = keep(pii.propose_spans(read_table(spark, folder, "documents")), "proposals")
    chances = pii.train_span_classifier(found)
    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: int) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)),
        F.sha2(_joined(strict), 256).alias("base_sha256"),
        _joined(pii.accepted(F.col("spans"), chances)).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's piecewise fingerprint, that of an edited text, and how alike they are."""
    return fuzzy_hash.fingerprint_edits(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a fifth of the documents is held out of learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def source_schedule(docs: DataFrame) -> DataFrame:
    """A curriculum of two phases for the sources of ``docs``, with SOURCE_WEIGHTS on average.

    Every other source, by name, has three quarters of its words due in the first half of the run;
    the rest have them due in the second half.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.col("place") % len(SOURCE_WEIGHTS) + 1)
    early = F.when(F.col("place") % 2 == 0, 1.5).otherwise(0.5)
    phases = F.array(
        F.struct(F.lit(0.5).alias("until"), (weight * early).alias("weight")),
        F.struct(F.lit(1.0).alias("until"), (weight * (2 - early)).alias("weight")),
    )
    sources = docs.select("source").distinct().withColumn("place", place)
    return sources.select("source", F.inline(phases))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of each document, and at which moments of the run."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs, source_schedule(docs))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), packing.default_tokenizer(), capacity=2048)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the exact phrases;
    ``labels`` has those of the notices as well. ``score`` is 1 if a phrase occurs, else the share
    of characters that match in the best notice, else 0.
    """
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    words, best = F.col("phrases.word"), F.array_max(F.transform("notices", lambda n: n["likeness"]))

    def labels(column: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(column)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    items = read_table(spark, folder, "benchmark")
    return ranking.rank_documents(read_table(spark, folder, "documents"), items, count=50)


#: The same for DuckDB, which scores every document that shares a word with an item.
RANKED_DOCUMENTS_SQL = r"""
with words as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
),
found as (select doc_id, term, count(*) as tf from words group by all),
sizes as (select doc_id, sum(tf)::bigint as n from found group by all),
totals as (select count(*)::bigint as docs, sum(n)::bigint as terms from sizes),
asked as (
    select distinct item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark
),
weights as (
    select term, floor(1000 * ln((2 * docs + 2)::double / (2 * count(*) + 1)::double))::bigint as w
    from found, totals group by term, docs
),
scores as (
    select item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * docs // terms))))::bigint as score
    from asked join weights using (term) join found using (term) join sizes using (doc_id), totals
    group by all
),
ranked as (
    select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
    from scores where score > 0
)
select * from ranked where rank <= 50
"""


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords and keys in each document.

    The counts and ``base_sha256`` cover those that stand in the text as they are; ``spans`` lists these
    and the encoded ones.
    """
    kinds = secret_scan.KINDS
    plain = F.filter("spans", lambda s: s["plain"])

    def count(kind: int) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")

    return secret_scan.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(kinds)),
        F.sha2(_joined(plain, kinds), 256).alias("base_sha256"),
        _joined(F.col("spans"), kinds).alias("spans"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every order of application, for each language.

    Documents without a language form a part with an empty name. Losses count the labelled documents.
    """
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    labels = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    parts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part")).join(labels, "doc_id", "left")
    return filter_audit.audit_filters(parts, filter_audit.failed_rules(docs))


#: The same for DuckDB: each document's failed filters as bits, counted anew for every order and step.
FILTER_INTERACTIONS_SQL = r"""
with texts as (
    select doc_id, coalesce(lang, '') as part, coalesce(text, '') as text,
        list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') as words
    from documents
),
failed as (
    select doc_id, part, coalesce(quality = 1, false) as good, coalesce(toxic = 1, false) as toxic, [
            len(words) < 200,
            100 * len(list_distinct(words)) < 50 * len(words),
            100 * (length(text) - length(regexp_replace(text, '[A-Z]', '', 'g'))) > 3 * length(text),
            regexp_matches(text, '[#$%&*|]'),
            row_number() over (partition by text order by doc_id) > 1
        ] as fails
    from texts left join labels using (doc_id)
),
grouped as (select part, fails, count(*) as n, sum(good::int) as good, sum(toxic::int) as toxic from failed group by part, fails),
letters as (select unnest(range(1, 6)) as i),
orders as (
    select [a.i, b.i, c.i, d.i, e.i] as places
    from letters a, letters b, letters c, letters d, letters e
    where len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5
),
steps as (
    select p.part, list_aggregate(list_transform(places, lambda i: chr((64 + i)::int)), 'string_agg', '') as filter_order,
        s.i::int as step, places[s.i] as place, places[:s.i - 1] as before
    from (select distinct part from grouped) p, orders, letters s
),
counted as (
    select part, filter_order, step, place,
        sum(n * (not early and not fails[place])::int) as kept,
        sum(n * (not early and fails[place])::int) as removed,
        sum(n * (early and fails[place])::int) as redundant,
        sum(n * (fails[place] and len(list_filter(fails, lambda f: f)) = 1)::int) as unique_fails,
        sum(good * (not early and fails[place])::int) as good_lost,
        sum(toxic * (not early and fails[place])::int) as toxic_lost
    from (select s.*, fails, n, good, toxic, len(list_filter(before, lambda i: fails[i])) > 0 as early from steps s join grouped using (part))
    group by all
)
select part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    sum(removed) over (partition by part, place) as shapley
from counted
"""
