"""The word tagger equals a sum over all paths, and finds made-up toxic words in texts that it has not seen."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.sampling import about
from marketlens.llm.toxicity import Chain, fit_toxicity, toxicity


def test_marginals_equal_a_sum_over_all_paths():
    chain = Chain({"bad": 2.5, "ba*": 0.0, "mean*": 1.5}, -1.2, np.array([[0.1, -0.7], [-0.4, 0.6]]))
    text = "so bad and plain words here meaning bad , x y".replace(",", "q").split()
    weights = [chain.plain + chain.clues.get(w, 0) + (1.5 if w.startswith("mean") else 0) for w in text]
    total, toxic = 0.0, np.zeros(len(text))
    for path in product((0, 1), repeat=len(text)):
        value = math.exp(sum(chain.steps[a, b] for a, b in zip((0, *path), path)) + sum(w for w, s in zip(weights, path) if s))
        total += value
        toxic += value * np.array(path)
    places, found = chain.found(text)
    assert places == [1, 6, 7]
    assert chain.marginals(places, found, len(text)) == pytest.approx((toxic / total)[places].tolist(), rel=1e-9)


def _texts(rng, count):
    """Made-up texts of invented words; the toxic ones hold words that begin with 'zork' or are 'blarg'."""
    plain = ["".join(rng.choice(list("aeioulmnst"), size=5)) for _ in range(300)]
    rows = []
    for i in range(count):
        toxic = int(i % 5 == 0)
        words = rng.choice(plain, size=60).tolist()
        for place in rng.choice(60, size=3 * toxic, replace=False):
            words[place] = rng.choice(["Blarg!", "zork" + rng.choice(plain)])
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(_texts(np.random.default_rng(1), 600), "doc_id long, text string, toxic int")
    return fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))


def test_batches_with_one_kind_of_text_give_the_same_model(spark, model):
    rows = spark.createDataFrame(_texts(np.random.default_rng(1), 600), "doc_id long, text string, toxic int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        alone = fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert alone.chain.clues == model.chain.clues and alone.weights == model.weights


def test_unseen_toxic_texts_are_found_with_their_passages(spark, model):
    rows = [(i, f"{t} {'long ' * 100_000 if i < 2 else ''}", y) for i, t, y in _texts(np.random.default_rng(2), 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = docs.select("text", F.col("score").alias("toxic"), toxicity(docs, model).alias("found")).collect()
    assert np.mean([(r.found.score >= 0.5) == bool(r.toxic) for r in found]) > 0.98
    spans = [r.text[a:b].lower() for r in found for a, b in r.found.spans]
    assert len(spans) > 80 and np.mean(["blarg" in s or "zork" in s for s in spans]) > 0.98


def test_texts_without_words_are_clean(spark, model):
    docs = spark.createDataFrame([(None,), ("",), (" \n",), ("123 !?",), ("blarg",)], "text string")
    *clean, bad = [r.found for r in docs.coalesce(1).select(toxicity(docs, model).alias("found")).collect()]
    assert {r.score for r in clean} == {clean[0].score} and clean[0].score < 0.5 and not any(r.spans for r in clean)
    assert bad.score >= 0.5 and bad.spans == [[0, 5]]


def test_without_two_kinds_of_labels_all_scores_are_zero(spark):
    docs = spark.createDataFrame([(1, "blarg"), (None, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 0), (1, None)], "doc_id long, toxic int")
    assert fit_toxicity(docs, labels) is None and fit_toxicity(docs, labels.limit(0)) is None
    assert {r.found.score for r in docs.select(toxicity(docs, None).alias("found")).collect()} == {0.0}


def test_samples_are_near_their_bound(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") < 50, "few").when(F.col("id") < 19_000, "many").alias("kind"))
    found = {r.kind: r["count"] for r in about(rows, "kind", "id", 1_000).groupBy("kind").count().collect()}
    assert found["few"] == 50 and 850 < found["many"] < 1_150 and None not in found
    assert about(rows.limit(0), "kind", "id", 10).count() == 0
