from pyspark.sql import functions as F

import corpus_pipeline
from casetrace.llm.tables import keep


def test_stages_keep_documents_whole(spark, odd_documents, no_documents, tmp_path):
    for docs in (odd_documents, no_documents):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, str(tmp_path))
            assert found.columns == docs.columns, name
            docs = keep(found, name)
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        assert packed.count() >= docs.count()


def test_languages_are_corrected(spark, documents_of):
    """The texts are made up; one has no language and one the wrong one."""
    english, spanish = "the mill by the old river is where we play", "el molino del viejo pueblo es donde jugamos"
    docs = documents_of([english, spanish] * 20).withColumn("lang", F.when(F.col("text") == english, "en").otherwise("es"))
    wrong = F.when(F.col("doc_id") == 0, None).when(F.col("doc_id") == 1, "en").otherwise(F.col("lang"))
    found = corpus_pipeline.identify_language(spark, docs.withColumn("lang", wrong), "")
    assert found.where(F.col("lang") == F.when(F.col("text") == english, "en").otherwise("es")).count() == 40


def test_whole_run(spark, odd_documents, tmp_path):
    """Both documents with the same words are made up; only one may stay."""
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    prose = "Write to jo@mail.example about the old mill by the river, where all the children play"
    made = spark.createDataFrame([(20, prose, "en", "web", 85), (21, prose, "en", "web", 85)], odd_documents.select(columns).schema)
    made.union(odd_documents.select(columns)).write.parquet(f"{tmp_path}/documents.parquet")
    docs = corpus_pipeline.identify_language(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert sorted(r.doc_id or 0 for r in docs.collect()) == [0, 1, 1, 6, 7, 20, 21]
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    ids = sorted(r.doc_id for r in docs.collect() if 0 < r.doc_id < 100)
    assert ids == [1, 6, 7, 20] and docs.count() == 5
    texts = {r.doc_id: r for r in corpus_pipeline.redact_personal_data(spark, docs, str(tmp_path)).collect()}
    assert texts[20].text == prose.replace("jo@mail.example", "<EMAIL>") and texts[20].n_chars == len(texts[20].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= set(texts)


def test_first_documents_are_not_broadcast(spark, documents_of):
    """Nearly every document is the first of its group, so their ids may not all go to every machine."""
    docs = documents_of(["one text", "another text"])
    plan = corpus_pipeline.drop_near_duplicates(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
