"""Language identification: known words first, then ever shorter character n-grams.

A model holds the frequency of common words in each language, and of the character n-grams of
those words. A known word of a text counts by its log frequency in each language. An unknown word
counts by its longest n-grams that the model knows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
#: Unknown words whose scores a task remembers before it starts over.
_REMEMBERED = 200_000
#: Words of a text that are looked up together.
_TOGETHER = 10_000


@dataclass
class LanguageModel:
    """Languages in alphabetical order, and a row of log frequencies for each word or n-gram.

    N-grams are marked with a leading space; those at a word's ends hold ``<`` or ``>``.
    """

    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray
    longest: int


class _Scorer(dict):
    """Row numbers by word; unknown words get a row when they are first looked up."""

    def __init__(self, model: LanguageModel):
        super().__init__((w, i) for w, i in model.rows.items() if w[0] != " ")
        self.model, self.known, self.next = model, dict(self), len(model.scores)
        self.waiting: list[list[int]] = []
        self.table = np.concatenate([model.scores, np.zeros((_REMEMBERED, len(model.languages)), np.float32)])

    def __missing__(self, word: str) -> int:
        row = self[word] = self.next
        self.waiting.append(self._longest_ngrams(f"<{word}>"))
        self.next += 1
        return row

    def _longest_ngrams(self, word: str) -> list[int]:
        rows = self.model.rows
        for size in range(self.model.longest, 0, -1):
            found = [r for i in range(len(word) - size + 1) if (r := rows.get(" " + word[i : i + size])) is not None]
            if found:
                return found
        return []

    def _score_waiting(self) -> None:
        """Give each new word the mean of its n-grams, or 0 if it has none; all at once, as most texts bring some."""
        sizes = np.fromiter(map(len, self.waiting), np.int64, len(self.waiting))
        some, starts = sizes > 0, sizes.cumsum() - sizes
        means = np.zeros((len(sizes), len(self.model.languages)), np.float32)
        if some.any():
            ngrams = np.fromiter(chain.from_iterable(self.waiting), np.int64, sizes.sum())
            means[some] = np.add.reduceat(self.model.scores[ngrams], starts[some]) / sizes[some, None]
        self.table[self.next - len(sizes) : self.next] = means
        self.waiting = []

    def total(self, words: list[str]) -> np.ndarray:
        """The summed log frequencies of the words in each language."""
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), _TOGETHER):
            if self.next > len(self.table) - _TOGETHER:
                self.clear()
                self.update(self.known)
                self.next = len(self.model.scores)
            part = words[start : start + _TOGETHER]
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            if self.waiting:
                self._score_waiting()
            total += self.table[rows].sum(axis=0)
        return total


def learn_languages(
    labelled: DataFrame, documents: int = 2000, words: int = 20_000, ngrams: int = 20_000, longest: int = 4
) -> LanguageModel:
    """Learn a model from ``labelled`` (doc_id, text, lang).

    The model is fitted on a sample of about ``documents`` documents of each language, picked by a
    hash of doc_id, and keeps at most ``words`` words and ``ngrams`` n-grams of up to ``longest``
    characters for each language; this bounds what reaches the driver. Rows with a null text or
    lang are ignored. Without any labelled text the model knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    share = labelled.groupBy("lang").agg((F.lit(documents) / F.count("*")).alias("share"))
    # one row for each language, as the model has; a join by language would gather each one's texts
    sample = labelled.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    counts = (
        sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term"))
        .where("term != ''")
        .groupBy("lang", "term")
        .agg(F.count("*").alias("n"))
    )
    marked = F.concat(F.lit("<"), "term", F.lit(">"))
    grams = counts.select(
        "lang",
        "n",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.least(F.lit(longest), F.length(marked))),
                    lambda size: F.transform(
                        F.sequence(F.lit(1), F.length(marked) - size + 1),
                        lambda at: F.concat(F.lit(" "), F.substring(marked, at, size)),
                    ),
                )
            )
        ).alias("term"),
    )
    grams = grams.groupBy("lang", "term").agg(F.sum("n").alias("n"))

    def most_frequent(terms: DataFrame, limit: int, kind: int) -> DataFrame:
        order = Window.partitionBy("lang").orderBy(F.desc("n"), "term")
        return (
            terms.withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= limit)
            .select("lang", "term", "n", F.lit(kind).alias("kind"))
        )

    table = most_frequent(counts, words, 0).union(most_frequent(grams, ngrams, 1)).toPandas()
    languages = sorted(table["lang"].unique())
    terms = sorted(table["term"].unique())
    rows = {term: i for i, term in enumerate(terms)}
    found = np.zeros((len(terms), len(languages)))
    found[table["term"].map(rows), table["lang"].map({x: i for i, x in enumerate(languages)})] = table["n"]
    is_gram = np.array([t[0] == " " for t in terms], dtype=bool)
    scores = np.zeros_like(found, dtype=np.float32)
    for kind in (is_gram, ~is_gram):
        total = found[kind].sum(axis=0)
        scores[kind] = np.log((found[kind] + 0.5) / (total + 0.5 * max(1, kind.sum())))
    return LanguageModel(languages, rows, scores, longest)


def identify(text: Column, model: LanguageModel) -> Column:
    """The language of each whole text: a struct of lang_pred and score.

    ``score`` is the language's share of the evidence of an average word, from 0 to 1; languages
    that tie go by alphabet. A null text, or one without a letter, is ``und`` with score 0, as is
    every text if the model knows no language.
    """
    scorers: list[_Scorer] = []

    @F.pandas_udf("lang_pred string, score double")
    def languages_of(texts: pd.Series) -> pd.DataFrame:
        if not scorers:
            scorers.append(_Scorer(shared.value))
        scorer, found = scorers[0], []
        for text in texts:
            words = _WORD.findall(text.lower()) if text else []
            if not scorer.model.languages or not any(c.isalpha() for word in words for c in word):
                found.append((UNDETERMINED, 0.0))
                continue
            mean = scorer.total(words) / len(words)
            odds = np.exp(mean - mean.max())
            best = int(odds.argmax())
            found.append((scorer.model.languages[best], float(odds[best] / odds.sum())))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    shared = SparkSession.active().sparkContext.broadcast(model)
    return languages_of(text)
