"""Toxic words in texts, tagged by a linear-chain conditional random field, and how toxic that makes a text."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.sampling import about
from marketlens.operators.materialize import materialize

#: Texts of either label that the tagger is fitted on, at most.
TEXTS_PER_LABEL = 4_000
#: Clues that are kept at most, the most telling ones: words and beginnings of words that toxic texts share.
CLUES = 5_000
#: Lengths of the beginnings of words that count as clues, besides whole words.
BEGINNINGS = (3, 4, 5, 6)
#: How much more often than by chance a clue must be in toxic texts: the least log-likelihood ratio, and the least ratio of rates.
TELLING = 25.0
RATIO = 8.0
#: Words on either side of a clue that the tagger learns from.
AROUND = 8

_WORD = re.compile(r"[^\W\d_]+")


def clues_of(word: str) -> list[str]:
    """The word in lower case, and its beginnings, marked by a star."""
    word = word.lower()
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)]


@dataclass
class Chain:
    """A chain over words with two states, clean (0) and toxic (1).

    ``clues`` gives the weight of each clue for the toxic state. All words
    without a clue look the same, so a stretch of them is one power of a
    2 x 2 matrix and texts cost time by their clues, not by their length.
    """

    clues: dict[str, float]
    plain: float
    steps: np.ndarray

    def __post_init__(self) -> None:
        self.heads = {clue.rstrip("*")[: min(BEGINNINGS)] for clue in self.clues}
        move = np.exp(self.steps) * np.array([1.0, math.exp(self.plain)])
        (a, b), (c, d) = move.tolist()
        middle, apart = (a + d) / 2, math.sqrt(((a - d) / 2) ** 2 + b * c)
        first, second = middle + apart, middle - apart
        self._fade = second / first
        self._main = tuple((x - second * same) / (first - second) for x, same in ((a, 1), (b, 0), (c, 0), (d, 1)))
        self._rest = tuple(same - x for x, same in zip(self._main, (1, 0, 0, 1)))
        self._step = tuple(np.exp(self.steps).ravel().tolist())

    def found(self, words: list[str]) -> tuple[list[int], list[float]]:
        """Places of the words that have a clue or stand closely between two that do, and their weights."""
        heads, n = self.heads, min(BEGINNINGS)
        places, weights = [], []
        for place in [i for i, w in enumerate(words) if w[:n].lower() in heads]:
            known = [self.clues[c] for c in clues_of(words[place]) if c in self.clues]
            if known:
                if places and place - places[-1] <= 4:
                    between = range(places[-1] + 1, place)
                    places.extend(between)
                    weights.extend([self.plain] * len(between))
                places.append(place)
                weights.append(self.plain + sum(known))
        return places, weights

    def _across(self, clean: float, toxic: float, words: int) -> tuple[float, float]:
        """Forward over some plain words, up to a common factor."""
        fade = self._fade**words
        (a, b, c, d), (e, f, g, h) = self._main, self._rest
        return clean * (a + fade * e) + toxic * (c + fade * g), clean * (b + fade * f) + toxic * (d + fade * h)

    def _back(self, clean: float, toxic: float, words: int) -> tuple[float, float]:
        fade = self._fade**words
        (a, b, c, d), (e, f, g, h) = self._main, self._rest
        return (a + fade * e) * clean + (b + fade * f) * toxic, (c + fade * g) * clean + (d + fade * h) * toxic

    def marginals(self, places: list[int], weights: list[float], length: int) -> list[float]:
        """The probability of the toxic state at each of these places of a text with ``length`` words."""
        a, b, c, d = self._step
        ahead, clean, toxic, last = [], 1.0, 0.0, -1
        for place, weight in zip(places, weights):
            clean, toxic = self._across(clean, toxic, place - last - 1)
            clean, toxic = clean * a + toxic * c, (clean * b + toxic * d) * math.exp(weight)
            total = clean + toxic
            clean, toxic, last = clean / total, toxic / total, place
            ahead.append((clean, toxic))
        out, clean, toxic, last = [], 1.0, 1.0, length
        for place, weight, (before, here) in zip(reversed(places), reversed(weights), reversed(ahead)):
            clean, toxic = self._back(clean, toxic, last - place - 1)
            out.append(here * toxic / (before * clean + here * toxic))
            raised = toxic * math.exp(weight)
            clean, toxic = a * clean + b * raised, c * clean + d * raised
            total = clean + toxic
            clean, toxic, last = clean / total, toxic / total, place
        return out[::-1]


def fit_chain(words: np.ndarray, states: np.ndarray, clues: list[str], rounds: int = 150, strength: float = 1e-5) -> Chain:
    """The most likely chain for stretches of labelled words, all of one length.

    ``words`` holds the numbers of each word's clues, filled up with the number
    one beyond the last, and ``states`` each word's state, or -1 past the end of
    a text. Gradients come from forward-backward sums over all stretches at once.
    """
    count, length, _ = words.shape
    known = states >= 0
    weight = np.zeros(len(clues) + 1)
    rest = np.array([-4.0, 0.0, -4.0, 0.0, 0.0])
    square_w, square_r, mean_w, mean_r = (np.zeros_like(x) for x in (weight, rest, weight, rest))
    one = (states == 1).astype(float)
    pairs = np.zeros(4)
    for before in (0, 1):
        for now in (0, 1):
            pairs[before * 2 + now] = ((states[:, :-1] == before) & (states[:, 1:] == now)).sum()
    for step in range(1, rounds + 1):
        plain, moves = rest[0], np.exp(rest[1:].reshape(2, 2))
        toxic = np.exp(np.clip(plain + weight[words].sum(axis=2), -30, 30)) * known
        ahead, back = np.empty((length, count, 2)), np.ones((length, count, 2))
        now = np.stack([np.ones(count), toxic[:, 0]], axis=1)
        ahead[0] = now / now.sum(axis=1, keepdims=True)
        for t in range(1, length):
            now = (ahead[t - 1] @ moves) * np.stack([np.ones(count), toxic[:, t]], axis=1)
            now = np.where(known[:, t, None], now, ahead[t - 1])
            ahead[t] = now / now.sum(axis=1, keepdims=True)
        joint = np.zeros(4)
        for t in range(length - 2, -1, -1):
            later = back[t + 1] * np.stack([np.ones(count), toxic[:, t + 1]], axis=1)
            both = ahead[t][:, :, None] * moves * later[:, None, :]
            joint += (both / both.sum(axis=(1, 2), keepdims=True))[known[:, t + 1]].sum(axis=0).ravel()
            now = np.where(known[:, t + 1, None], later @ moves.T, back[t + 1])
            back[t] = now / now.sum(axis=1, keepdims=True)
        both = ahead * back
        likely = (both[:, :, 1] / both.sum(axis=2)).T * known
        miss = one - likely
        slope_w = np.bincount(words.ravel(), np.repeat(miss.ravel(), words.shape[2]), minlength=len(weight)) / count - strength * weight
        slope_w[-1] = 0
        slope_r = np.r_[miss.sum(), pairs - joint] / count - strength * rest
        for value, slope, mean, square in ((weight, slope_w, mean_w, square_w), (rest, slope_r, mean_r, square_r)):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Chain(dict(zip(clues, weight[:-1].tolist())), float(rest[0]), rest[1:].reshape(2, 2))


@dataclass
class ToxicityModel:
    """A chain that tags words, and the weights that turn its marginals into the score of a text."""

    chain: Chain
    weights: tuple[float, float, float]

    def tag(self, text: str | None) -> tuple[list[int], list[float], list[str]]:
        words = _WORD.findall(text or "")
        places, weights = self.chain.found(words)
        return places, self.chain.marginals(places, weights, len(words)) if places else [], words

    def score(self, marginals: Iterable[float]) -> float:
        """From 0 to 1, by the likeliest toxic word and by how many are to be expected."""
        top, expected = evidence(marginals)
        base, by_top, by_expected = self.weights
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, base + by_top * top + by_expected * expected))))

    def spans(self, text: str, places: list[int], marginals: list[float]) -> list[tuple[int, int]]:
        """Start and end in characters of each run of words that are toxic rather than not."""
        bad = {p for p, m in zip(places, marginals) if m >= 0.5}
        if not bad:
            return []
        out, last = [], -2
        for place, match in enumerate(_WORD.finditer(text)):
            if place in bad:
                if place == last + 1:
                    out[-1] = (out[-1][0], match.end())
                else:
                    out.append(match.span())
                last = place
        return out


def evidence(marginals: Iterable[float]) -> tuple[float, float]:
    """The probability of the likeliest toxic word, and the logarithm of one more than the expected number of them."""
    some = list(marginals)
    return max(some, default=0.0), math.log1p(sum(some))


def _without_copies(texts: DataFrame) -> DataFrame:
    """One of several texts of a label that share nearly all words, so that a copied text does not make its words telling."""
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    least = [F.array_min(F.transform(words, lambda w, seed=seed: F.xxhash64(w, F.lit(seed)))) for seed in (1, 2)]
    return texts.groupBy("toxic", F.struct(*least).alias("print")).agg(F.min(F.struct("id", "text")).alias("first")).select("toxic", "first.*")


def _telling_clues(texts: DataFrame, sizes: dict[int, int]) -> list[str]:
    """Clues that toxic texts have far more often than clean ones; each text counts a clue once."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update({c for w in set(_WORD.findall(text)) for c in clues_of(w)})
            for toxic, found in enumerate(seen):
                if found:  # pandas takes an empty list for numbers, which are no clues
                    yield pd.DataFrame({"clue": list(found), "clean": 0 if toxic else list(found.values()), "toxic": list(found.values()) if toxic else 0})

    sums = texts.mapInPandas(count, "clue string, clean long, toxic long").groupBy("clue").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rate = sizes[1] / (sizes[0] + sizes[1])
    both = F.col("clean") + F.col("toxic")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (both * expected))).otherwise(0.0)
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (sizes[0] / sizes[1])
    surprise = 2 * (part(F.col("toxic"), rate) + part(F.col("clean"), 1 - rate))
    best = sums.where((surprise >= TELLING) & (ratio >= RATIO)).orderBy(surprise.desc(), "clue").limit(CLUES)
    return sorted(r["clue"] for r in best.select("clue").collect())


def _stretches(texts: DataFrame, clues: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Labelled words around clues, and some without one: the clue numbers and the state of each word.

    A word is labelled toxic if it has a telling clue and stands in a toxic
    text. Each text gives up to eight stretches, spread over all of it.
    """
    number, size, depth = {c: i for i, c in enumerate(clues)}, 2 * AROUND + 1, len(BEGINNINGS) + 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chain = Chain(dict.fromkeys(clues, 0.0), 0.0, np.zeros((2, 2)))
        for batch in batches:
            out = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = _WORD.findall(text)
                places = chain.found(words)[0]
                chosen = {places[i * len(places) // 8] for i in range(8)} if places else set()
                for middle in sorted(chosen | {len(words) // 2}):
                    some = words[max(0, middle - AROUND) : middle + AROUND + 1]
                    known = np.full((size, depth), len(clues), dtype=np.int32)
                    state = np.full(size, -1, dtype=np.int32)
                    for i, word in enumerate(some):
                        has = [number[c] for c in clues_of(word) if c in number]
                        known[i, : len(has)] = has
                        state[i] = toxic if has else 0
                    out.append(np.r_[known.ravel(), state].tobytes())
            yield pd.DataFrame({"stretch": out})

    found = texts.mapInPandas(cut, "stretch binary").toPandas()["stretch"]
    all_ = np.frombuffer(b"".join(sorted(found)), dtype=np.int32).reshape(-1, size * (depth + 1))
    return all_[:, : size * depth].reshape(-1, size, depth), all_[:, size * depth :]


def _text_weights(evidence_: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of a text's label on its evidence, by Newton steps."""
    x = np.c_[np.ones(len(toxic)), evidence_]
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.array([1e-6, 1e-2, 1e-2])
        slope = x.T @ (weight * (toxic - p)) - ridge * w
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
    return tuple(w.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = TEXTS_PER_LABEL) -> ToxicityModel | None:
    """Fit on about ``most`` labelled texts of either kind; None if there is none of one kind.

    ``labels`` says for ids whether the text is toxic (1) or not (0). Words of
    toxic texts are labelled by what sets those texts apart, the chain learns
    from these words, and the score of a text from the chain's marginals. Rows
    with a NULL id, text or label are left out; repeated ones count each. The
    driver receives numbers of words in stretches of fixed length, no texts.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = F.broadcast(about(known, "toxic", "id", most))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    texts = materialize(_without_copies(rows.join(chosen, "id")))
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    clues = _telling_clues(texts, sizes)
    chain = fit_chain(*_stretches(texts, clues), clues)
    tagger = ToxicityModel(chain, (0.0, 0.0, 0.0))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [evidence(tagger.tag(t)[1]) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "top": [t for t, _ in found], "expected": [e for _, e in found]})

    seen = texts.mapInPandas(weigh, "toxic int, top double, expected double").toPandas().sort_values(["toxic", "top", "expected"])
    toxic = seen["toxic"].to_numpy()
    weight = np.where(toxic == 1, total[1] / sizes[1], total[0] / sizes[0]) / sum(total.values()) * len(toxic)
    return ToxicityModel(chain, _text_weights(seen[["top", "expected"]].to_numpy(), toxic, weight))


def toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> Column:
    """A struct for the whole text: ``score`` from 0 to 1, and ``spans``, start and end of its toxic passages.

    Positions count characters from 0, ends are exclusive. A NULL or empty text
    is scored like one without any clue. Without a model all scores are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<array<int>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            scores, spans = [], []
            for text in texts:
                places, marginals = known.tag(text)[:2] if known else ([], [])
                scores.append(known.score(marginals) if known else 0.0)
                spans.append([list(s) for s in known.spans(text, places, marginals)] if places else [])
            yield pd.DataFrame({"score": scores, "spans": spans})

    return tag(F.col(text_col))


def document_toxicity(spark: SparkSession, base_path: str) -> DataFrame:
    """The toxicity of every document, learned on four fifths of the labelled ones.

    ``doc_id``, ``held_out`` (not learned from: the CRC-32 of the id as text is
    divisible by 5), ``score``, ``predicted`` (1 from a score of 0.5 on) and the
    ``spans`` of toxic passages.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{base_path}/labels.parquet").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")
