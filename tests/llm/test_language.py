import random

from pyspark.sql import functions as F

from casetrace.llm.language import identify, learn_languages

WORDS = {
    "en": "the of and that with have this from they would there what about which when people water other".split(),
    "de": "der die und nicht ein mit dem auch sich werden schon wieder zwischen straße mädchen haben über".split(),
    "fr": "le la les des une dans que pour avec être sont mais nous vous été même déjà français leurs".split(),
}


def sentence(lang, made, new=False):
    words = made.choices(WORDS[lang], k=made.randint(3, 40))
    return " ".join(a + b if new else a for a, b in zip(words, reversed(words)))


def test_held_out_accuracy(documents_of):
    made = random.Random(2)
    langs = [made.choice(list(WORDS)) for _ in range(600)]
    known = documents_of([sentence(x, made) for x in langs], lang=langs)
    model = learn_languages(known.where("doc_id < 300"))
    for new in (False, True):  # unseen words are compounds of known ones
        fresh = documents_of([sentence(x, made, new).upper() for x in langs], lang=langs)
        found = fresh.select("lang", identify(F.col("text"), model).alias("found")).select("lang", "found.*").collect()
        assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
        assert all(0 < r.score <= 1 for r in found)


def test_odd_rows(odd_documents, no_documents):
    model = learn_languages(odd_documents)
    assert model.languages == ["de", "en"]
    found = odd_documents.select("doc_id", identify(F.col("text"), model).alias("found")).select("doc_id", "found.*").collect()
    assert len(found) == 10
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {2, 3, 4, 5, None}
    assert all(r.score == 0 for r in found if r.lang_pred == "und")
    unknowing = learn_languages(no_documents)
    assert {r[0] for r in odd_documents.select(identify(F.col("text"), unknowing)["lang_pred"]).collect()} == {"und"}
    assert no_documents.select(identify(F.col("text"), model)).count() == 0
