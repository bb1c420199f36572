"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, chosen so that any two differ in many places. One binary
classifier per bit predicts it from the frequencies of a text's letter sequences. The text's language is
the one whose codeword fits the predicted bits best, each weighted by how sure its classifier is, so a few
wrong bits are made up for by the others. When the second-best codeword fits almost as well, the text is
flagged as ambiguous.

The classifiers are fitted on a bounded sample of labelled texts that gives each language the same room.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.shared import c, key_remainder, read_corpus, stored

UNDETERMINED = "und"
FEATURES = 2048
CHARS_AT_ONCE = 1 << 20
# Lower-case letters by code point, spaces for everything else. Scripts beyond this have no case.
_SPACED = np.array([ord(chr(k).lower()[0]) if chr(k).isalpha() else 32 for k in range(0x20000)], np.uint32)
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def features(text: str) -> np.ndarray:
    """Frequencies of a text's letter pairs and triples in hashed cells, as a vector of length 1.

    Letters are lower-cased and everything else counts as space. Long texts are counted in pieces.
    """
    counts = np.zeros(FEATURES)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    for at in range(0, len(codes), CHARS_AT_ONCE):
        part = codes[max(0, at - 2) : at + CHARS_AT_ONCE]
        part = np.where(part < len(_SPACED), _SPACED[np.minimum(part, len(_SPACED) - 1)], part).astype(np.uint32)
        pairs = part[:-1] * _MIX[0] + part[1:] * _MIX[1]
        for hashed in (pairs, pairs[:-1] + part[2:] * _MIX[2]):
            counts += np.bincount((hashed ^ (hashed >> np.uint32(15))) * _MIX[1] >> np.uint32(21), minlength=FEATURES)
    counts = np.sqrt(counts)
    return counts / max(1.0, np.linalg.norm(counts))


def codebook(languages: int, bits: int | None = None, tries: int = 200, seed: int = 7) -> np.ndarray:
    """Codewords of -1 and 1 per language: of several random books, the one with the largest least distance."""
    bits = bits or 8 + 4 * int(np.ceil(np.log2(max(2, languages))))
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(tries):
        book = rng.choice([-1.0, 1.0], (languages, bits))
        same = book @ book.T
        np.fill_diagonal(same, -bits)
        least = (bits - same.max()) / 2
        if least > apart:
            best, apart = book, least
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    sharpness: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score between 0 and 1, and whether another language fits almost as well."""
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, True
        margins = np.append(features(text), 1.0) @ self.weights
        loss = np.log1p(np.exp(-self.sharpness * np.clip(self.codes * margins, -3, 3))).sum(1)
        fit = np.exp(loss.min() - loss)
        fit /= fit.sum()
        order = np.argsort(-fit, kind="stable")
        return self.languages[order[0]], float(min(1.0, fit[order[0]])), bool(len(order) > 1 and fit[order[1]] > 0.5 * fit[order[0]])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 8000, ridge: float = 1e-3) -> LanguageModel:
    """Fit on about ``sample_rows`` labelled texts, the same number of each language where there are enough.

    Rows with a null language or a text without letters are left out.
    """
    rows = labelled.where(c(lang_col).isNotNull() & c(text_col).isNotNull()).select(c(text_col).alias("text"), c(lang_col).alias("lang"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.empty((0, 1)), np.empty((FEATURES + 1, 1)), 1.0)
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample_rows / len(languages) / counts[lang])])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(shares, c("lang")) * 1_000_000)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[has_letter(t) for t in batch["text"]]]
            yield pd.DataFrame({"lang": batch["lang"], "vector": [features(t).astype("<f4").tobytes() for t in batch["text"]]})

    known = stored(sample.mapInPandas(vectors, "lang string, vector binary"), "language-vectors").toPandas()
    x = np.frombuffer(b"".join(map(bytes, known["vector"])), "<f4").reshape(-1, FEATURES).astype(np.float64)
    x = np.column_stack([x, np.ones(len(x))])
    of = known["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(np.int64)
    codes = codebook(len(languages))
    balance = 1 / np.bincount(of, minlength=len(languages)).clip(1)[of]
    weighted = x * balance[:, None]
    weights = np.linalg.solve(weighted.T @ x + ridge * np.eye(x.shape[1]), weighted.T @ codes[of])
    return LanguageModel(languages, codes, weights, sharpness=4.0)


def identified(text: str | Column, model: LanguageModel) -> Column:
    """Struct column ``lang, score, ambiguous`` for whole texts.

    Null texts and texts without a letter are undetermined, with score 0. On a tie the language first in
    alphabetical order wins. Equal texts get equal results, and only the text is read.
    """

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; the model has not seen the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = key_remainder("doc_id", 4) == 2
    model = fit(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), identified("text", model).alias("found"))
    return found.select("doc_id", "held_out", c("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
