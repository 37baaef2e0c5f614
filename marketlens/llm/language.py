"""Language of texts: first the language family, then duels between its languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.sampling import about

#: Families of closely related languages, by language code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("ar", "he", "mt"),
}
#: Texts of each language that the classifiers are fitted on, at most about: those of the smallest id hashes.
TEXTS_PER_LANGUAGE = 500
#: The same for all languages together. With more than 20, each gives an equal part.
TEXTS = 10_000
#: Languages that are learned, at most: the most frequent ones. There is a classifier for every two of a family.
LANGUAGES = 60
#: Hash buckets for groups of one to three letters.
BUCKETS = 4_096
#: The answer for a text without a letter.
UNKNOWN = "und"

_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}


class LetterGroups:
    """Turns whole texts into unit vectors of letter group frequencies."""

    def __init__(self) -> None:
        self.letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)

    def vector(self, text: str | None) -> np.ndarray | None:
        """Square roots of the frequencies at length one; None if the text has no letter.

        Case counts for nothing, and all between two words is one space.
        """
        codes = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype=np.uint32)
        letter = self.letter[codes]
        if not letter.any():
            return None
        ends = np.r_[True, letter[:-1]] | letter
        codes = np.where(letter, codes, 32)[ends].astype(np.uint32)
        groups = [codes * np.uint32(2654435761)]
        for _ in range(2):
            last = groups[-1]
            groups.append((last[:-1] ^ (last[:-1] >> np.uint32(15))) * np.uint32(2246822519) + codes[-len(last) + 1 :] if len(last) > 1 else last[:0])
        counts = sum(np.bincount((g * np.uint32(3266489917)) >> np.uint32(20), minlength=BUCKETS) for g in groups)
        root = np.sqrt(counts)
        return (root / np.linalg.norm(root)).astype(np.float32)


def fit_svm(x: np.ndarray, sign: np.ndarray, strength: float = 1e-4, steps: int = 200) -> np.ndarray:
    """A linear support vector machine with squared hinge loss: weights, the last one a constant.

    Both classes weigh the same. Accelerated gradient steps from zero, so the
    result depends on the rows alone.
    """
    x = np.c_[x, np.ones(len(x), dtype=x.dtype)]
    sign = sign.astype(x.dtype)
    share = np.where(sign > 0, 0.5 / (sign > 0).sum(), 0.5 / (sign < 0).sum()).astype(x.dtype)
    rate = 1 / (2 * 2 + strength)
    w = ahead = np.zeros(x.shape[1], dtype=x.dtype)
    for step in range(steps):
        loss = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (strength * ahead - 2 * x.T @ (share * sign * loss))
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


@dataclass
class Duels:
    """One linear classifier for every two of some classes; the class that wins most duels is the answer."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, names: np.ndarray) -> Duels:
        classes = sorted(set(names))
        weights = []
        for a, b in combinations(classes, 2):
            both = (names == a) | (names == b)
            weights.append(fit_svm(x[both], np.where(names[both] == a, 1.0, -1.0)))
        return cls(classes, np.array(weights).reshape(-1, x.shape[1] + 1))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winning class of each row and how sure that is: from 0 to 1, by its narrowest duel."""
        wins = np.zeros((len(x), len(self.classes)))
        least = np.full(wins.shape, np.inf)
        for w, (a, b) in zip(self.weights, combinations(range(len(self.classes)), 2)):
            margin = x @ w[:-1] + w[-1]
            for c, m in ((a, margin), (b, -margin)):
                wins[:, c] += (m > 0) + 0.1 * np.tanh(m) / len(self.classes)
                least[:, c] = np.minimum(least[:, c], m)
        best = wins.argmax(axis=1)
        sure = 1 / (1 + np.exp(-3 * np.clip(least[np.arange(len(x)), best], -20, 20)))
        return np.array(self.classes, dtype=object)[best], sure


@dataclass
class LanguageModel:
    """Duels between families, and within each family between its languages."""

    families: Duels
    languages: dict[str, Duels]

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        family = np.array([_FAMILY.get(code, code) for code in languages], dtype=object)
        return cls(Duels.fit(x, family), {f: Duels.fit(x[family == f], languages[family == f]) for f in sorted(set(family))})

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and a score from 0 to 1."""
        family, score = self.families.decide(x)
        out = np.empty(len(x), dtype=object)
        for name in set(family):
            rows = np.flatnonzero(family == name)
            out[rows], sure = self.languages[name].decide(x[rows])
            score[rows] *= sure
        return out, score


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``most`` whole texts of each language in ``labelled``; None if none has a letter.

    Rows with a NULL id, text or language are left out; repeated ones count each.
    Each row says by its id whether it is chosen, so no text moves. The driver
    receives one vector of fixed size for each chosen text, ``TEXTS`` in all.
    """
    rows = labelled.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(F.col("text").isNotNull())
    chosen = about(rows, "lang", "id", most, LANGUAGES, TEXTS)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = LetterGroups()
        for batch in batches:
            made = [groups.vector(t) for t in batch["text"]]
            has = [v is not None for v in made]
            yield pd.DataFrame({"id": batch["id"][has], "lang": batch["lang"][has], "vector": [v.tobytes() for v in made if v is not None]})

    found = chosen.mapInPandas(vectors, "id long, lang string, vector binary").toPandas().sort_values(["lang", "id", "vector"])
    if found.empty:
        return None
    return LanguageModel.fit(np.stack([np.frombuffer(v, dtype=np.float32) for v in found["vector"]]), found["lang"].to_numpy(dtype=object))


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> Column:
    """The predicted ``lang`` and its ``score`` from 0 to 1 for the whole text of ``text_col``, as a struct.

    Texts that are NULL or have no letter get ``und`` and 0, as do all texts
    without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        groups = LetterGroups()
        for texts in batches:
            lang, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            for start in range(0, len(texts), 1_000):
                made = [groups.vector(t) for t in texts.iloc[start : start + 1_000]]
                rows = [start + i for i, v in enumerate(made) if v is not None]
                if rows and shared.value is not None:
                    lang[rows], score[rows] = shared.value.predict(np.stack([v for v in made if v is not None]))
            yield pd.DataFrame({"lang": lang, "score": score})

    return predict(F.col(text_col))


def document_languages(spark: SparkSession, base_path: str) -> DataFrame:
    """The language of every document, learned on two thirds of them.

    ``doc_id``, ``held_out`` (not learned from: the CRC-32 of the id as text
    leaves 1 when divided by 3), ``lang_pred`` and ``score``.
    """
    docs = spark.read.parquet(f"{base_path}/documents.parquet").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = fit_languages(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", identify(docs, model).alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
