"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, accents, full-width and look-alike letters, and digits or signs written
for letters. An Aho-Corasick automaton then finds all lexicon terms in one pass. A term counts where a
word begins with it, so that inflected and compound forms are caught, unless the word stands inside an
exception phrase. The weights found are summed, divided by the text's length, and turned into a score
between 0 and 1.

Terms, weights, exceptions and the calibration are learned from a bounded sample of labelled texts.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.shared import c, key_remainder, read_corpus, stored

TERM_CHARS = range(4, 9)
TEXTS_PER_COUNT = 500
#: Digits and signs written for letters.
SUBSTITUTES = dict(zip("0134578@$", "oieastbas"))
#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁαβεικνορτυχ", "abekmhopctyxijsdabeikvoptux"))


def _fold_table() -> dict[int, str]:
    """Code points to folded letters: accents dropped up to Latin Extended-B, full-width forms narrowed."""
    table = {}
    for code in [*range(0x41, 0x250), *range(0xFF01, 0xFF5F)]:
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if base != chr(code):
            table[code] = base
    for letter, latin in (SUBSTITUTES | LOOK_ALIKES).items():
        table[ord(letter)] = table[ord(letter.upper())] = latin
    return table


FOLDS = _fold_table()


def folded(text: str | None) -> str:
    return (text or "").translate(FOLDS)


@dataclass
class Lexicon:
    """Term weights, phrases in which terms don't count, and the two numbers of the calibration."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = 0.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(phrase, (len(phrase), None))
            if len(self._automaton):
                self._automaton.make_automaton()
        return self._automaton

    def density(self, text: str | None) -> float:
        """Weight of the terms found per hundred characters; of terms that start together, the largest."""
        text, found, excepted = folded(text), {}, []
        if not text or not len(self.automaton()):
            return 0.0
        for end, (length, weight) in self.automaton().iter(text):
            start = end - length + 1
            if start and text[start - 1].isalnum():
                continue
            if weight is not None:
                found[start] = max(found.get(start, 0.0), weight)
            elif end + 1 == len(text) or not text[end + 1].isalnum():
                excepted.append((start, end))
        excepted.sort()
        total, reach, passed = 0.0, -1, 0
        for at in sorted(found):
            while passed < len(excepted) and excepted[passed][0] <= at:
                reach = max(reach, excepted[passed][1])
                passed += 1
            total += found[at] if at > reach else 0.0
        return 100 * total / (len(text) + 100)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(self.density(text)) + self.offset))))


def text_terms(text: str | None) -> tuple[set[str], set[str]]:
    """Beginnings of a text's words, and the words themselves."""
    words = set("".join(ch if ch.isalnum() else " " for ch in folded(text)).split())
    return {w[:n] for w in words for n in TERM_CHARS if len(w) >= n}, words


def _term_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each word beginning and word occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_PER_COUNT):
                found = {0: Counter(), 1: Counter()}
                for text, toxic in batch[["text", "toxic"]].iloc[at : at + TEXTS_PER_COUNT].itertuples(index=False):
                    starts, words = text_terms(text)
                    found[int(toxic)].update([(t, False) for t in starts] + [(w, True) for w in words])
                rows = [(*term, found[1][term], found[0][term]) for term in found[0] | found[1]]
                yield pd.DataFrame(rows, columns=["term", "whole", "toxic", "clean"])

    rows = sample.mapInPandas(count, "term string, whole boolean, toxic long, clean long")
    return rows.groupBy("term", "whole").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _calibrated(densities: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over ``log(1 + density)``, both labels weighing the same."""
    x = np.column_stack([np.log1p(densities), np.ones(len(labels))])
    weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = np.diag([1e-4, 1e-4])
        w = w - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, x.T @ (weight * (p - labels)) + pull @ w)
    return float(w[0]), float(w[1])


def learn_lexicon(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 20_000,
    max_terms: int = 20_000,
    min_texts: int = 3,
    min_log_odds: float = 2.0,
    exceptions: Iterable[str] = (),
) -> Lexicon:
    """A lexicon from labelled texts (label 1: toxic, 0: clean; rows with another label are ignored).

    About ``sample_rows`` rows, chosen by their text's hash, are read. A word beginning becomes a term when
    at least ``min_texts`` toxic texts have it and its log-odds between toxic and clean texts reach
    ``min_log_odds``. Words that begin like a term but are usual in clean texts become exceptions, beside
    those given. Without any toxic text the lexicon is empty and every score is low.
    """
    rows = labelled.where(c(label_col).isin(0, 1)).select(c(text_col).alias("text"), c(label_col).cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, rows.count()))
    sample = stored(rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000), "labelled-texts")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    odds = F.log((c("toxic") + 0.5) / (toxic + 1)) - F.log((c("clean") + 0.5) / (clean + 1))
    counts = stored(_term_counts(sample).withColumn("odds", odds), "terms")
    kept = counts.where((~c("whole")) & (c("toxic") >= min_texts) & (c("odds") >= min_log_odds))
    weights = {r.term: r.odds for r in kept.orderBy(F.desc(c("odds") * c("toxic")), "term").limit(max_terms).collect()}
    starts = F.array(*[F.substring("term", 1, n) for n in TERM_CHARS])
    innocent = counts.where(c("whole") & (c("clean") >= min_texts) & (c("odds") <= 0)).join(
        F.broadcast(kept.select(c("term").alias("start")).limit(max_terms)), F.array_contains(starts, c("start")), "left_semi"
    )
    usual = {r.term for r in innocent.orderBy(F.desc("clean"), "term").limit(max_terms).collect()}
    lexicon = Lexicon(weights, frozenset(usual | {folded(e) for e in exceptions}))

    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.density, na_action=None).astype("float64")

    known = sample.select("toxic", density("text").alias("density")).toPandas()
    lexicon.slope, lexicon.offset = _calibrated(known["density"].to_numpy(), known["toxic"].to_numpy()) if len(known) else (1.0, -5.0)
    return lexicon


def toxicity(text: str | Column, lexicon: Lexicon) -> Column:
    """Score column between 0 and 1. A null or empty text scores like one without any term."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t) for t in texts], dtype="float64")

    return score(text)


def production_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Lexicon from the labelled documents, leaving out the fold kept for evaluation."""
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out("doc_id"))
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return learn_lexicon(docs.join(labels, "doc_id"))


def held_out(key: str) -> Column:
    return key_remainder(key, 3) == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether it was kept from learning."""
    lexicon = production_lexicon(spark, data_dir)
    scored = read_corpus(spark, data_dir, "documents").select("doc_id", held_out("doc_id").alias("held_out"), toxicity("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (c("score") >= 0.7).cast("int"))
