"""Every stage of the corpus pipeline takes odd rows, clashing column names and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the operators use for columns of their own.
CLASHING = ("id", "row", "size", "hash", "pattern", "times", "words", "pairs", "found", "given", "fp", "cell", "_gone", "_salt", "kept")


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up texts: prose with a made-up address, copies, blanks, a very long one and NULLs.
    prose = " ".join(f"word{i % 41} and thing{i % 37}" for i in range(60))
    texts = [prose + " mail jo.doe@mail.org", prose, prose, None, "", " \n\t ", "one", prose * 200, "привет 😀 " + " ".join(map(str, range(50)))]
    rows = [(i, text, None if i % 4 == 0 else "en", None if i % 3 == 0 else f"s{i % 2}", None if text is None else len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, lang string, source string, n_chars int")
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_takes_odd_rows_and_keeps_other_columns(spark, odd, documents, name, stage):
    found = stage(spark, documents, odd)
    wanted = set(documents.columns) - ({"text"} if name == "token ids" else set())
    assert wanted <= set(found.columns)
    rows = found.collect()
    assert {r.doc_id for r in rows} <= set(range(9))
    assert all(r[c] == c for r in rows for c in CLASHING)
    if name in ("personal data", "token ids"):
        assert len(rows) == 10
    if name == "near-duplicates":
        assert {2, 4, 5} & {r.doc_id for r in rows} == set() and {3, 6} <= {r.doc_id for r in rows}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_of_an_empty_table_is_empty(spark, odd, documents, name, stage):
    assert stage(spark, documents.limit(0), odd).isEmpty()
