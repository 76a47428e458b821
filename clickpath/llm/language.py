"""Language identification in two steps: language family, then language.

A multinomial model over hashed letter trigrams predicts the family.  Within a
family, one linear support vector machine per pair of languages votes, so each
machine only has to learn what separates two close relatives.  Training runs
on Spark ML over a bounded sample per language; predictions go over whole
texts in Arrow batches with the small weight matrices.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import regex
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.batches import map_rows, with_results

#: Close relatives by language code.  A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "nb", "nn", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}
UNKNOWN = "und"
BUCKETS = 2048
#: Training rows per language, in expectation.
SAMPLE_PER_LANGUAGE = 600

_LETTER = regex.compile(r"\p{L}")
_SPACED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def trigram_shares(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, unit length in total.

    Only letters count: everything else is a space, and runs of spaces are one,
    so word starts and ends are part of the trigrams.
    """
    line = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(_SPACED).split()) + b" ", np.uint8)
    if len(line) < 3:
        return np.zeros(BUCKETS)
    wide = line.astype(np.uint32)
    codes = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    counts = np.bincount((codes * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS)
    return np.sqrt(counts / counts.sum())


def family_of(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


@dataclass
class LanguageModel:
    """Families with their weights, and per family a machine for each language pair."""

    families: list[str]
    languages: dict[str, list[str]]
    weights: np.ndarray
    bias: np.ndarray
    machines: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score).  The score is the probability of the family times the
        winner's weakest margin, squashed to 0..1.  NULL and letterless texts,
        and any text when nothing was learned, give (``und``, 0)."""
        if not self.families or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        x = trigram_shares(text)
        logits = self.weights @ x + self.bias
        shares = np.exp(logits - logits.max())
        best = int(shares.argmax())
        score = float(shares[best] / shares.sum())
        members = self.languages[self.families[best]]
        votes = dict.fromkeys(members, 0)
        margin = {}
        for pair in combinations(members, 2):
            weights, bias = self.machines[pair]
            m = float(weights @ x + bias)
            winner, loser = (pair[1], pair[0]) if m > 0 else pair
            votes[winner] += 1
            margin[winner, loser] = abs(m)
        lang = max(members, key=lambda name: votes[name])
        lost = [margin.get((lang, other), 0.0) for other in members if other != lang]
        return lang, score * (1 / (1 + np.exp(-3 * min(lost))) if lost else 1.0)


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on rows with a text and a language.

    About ``sample_per_language`` rows of each language are used, drawn by a
    hash of the id; languages with fewer rows use them all.  Letterless texts
    teach nothing and are left out first.  With no usable row the model knows
    no language; with one language it always answers that.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel([], {}, np.zeros((0, BUCKETS)), np.zeros(0))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("language sample")), F.lit(1_000_000)) / 1e6
    rate = F.coalesce(*(F.when(F.col(lang_col) == n, F.lit(min(1.0, sample_per_language / size))) for n, size in sorted(sizes.items())))
    sample = map_rows(
        known.filter(draw < rate).select(lang_col, text_col),
        lambda langs, texts: ((n, trigram_shares(t).tolist()) for n, t in zip(langs, texts) if _LETTER.search(t)),
        "lang string, x array<double>",
    ).select("lang", array_to_vector("x").alias("features"))
    sample = sample.repartition(2).persist()
    try:
        names = sorted(r[0] for r in sample.select("lang").distinct().collect())
        families = sorted({family_of(n) for n in names})
        languages = {f: [n for n in names if family_of(n) == f] for f in families}
        weights, bias = np.zeros((len(families), BUCKETS)), np.zeros(len(families))
        if len(families) > 1:
            to_family = F.coalesce(*(F.when(F.col("lang") == n, F.lit(float(families.index(family_of(n))))) for n in names))
            fit = LogisticRegression(regParam=1e-3, maxIter=15, family="multinomial", standardization=False).fit(
                sample.select("features", to_family.alias("label")))
            weights, bias = fit.coefficientMatrix.toArray(), fit.interceptVector.toArray()
        machines = {}
        for members in languages.values():
            for a, b in combinations(members, 2):
                pair = sample.filter(F.col("lang").isin(a, b)).select(
                    "features", (F.col("lang") == b).cast("double").alias("label"))
                svm = LinearSVC(regParam=1e-3, maxIter=15, standardization=False).fit(pair)
                machines[a, b] = svm.coefficients.toArray(), float(svm.intercept)
    finally:
        sample.unpersist()
    return LanguageModel(families, languages, weights, bias, machines)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with ``lang_pred`` and ``score`` for every row's whole text."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def of(texts):
        model = held.value
        return (model.predict(text) for text in texts)

    return with_results(docs, text_col, of, "lang_pred string, score double", keep)
