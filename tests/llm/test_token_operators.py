"""Tokenizers agree with the public libraries on whole texts, and bytes survive the round trip."""

import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import byte_bpe, token_counts

TEXTS = [
    "", None, " ", "a", "It's 12 o'clock;\n\n  näive café – 東京 😀", "x" * 3_000, "ab" * 20_000, "THE!! the### \x1c\x85 　end",
    "<|endoftext|> is text <|startoftext|>", "é İstanbul ΣΣ", "the the the\r\n\t", "same", "same",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_ids_equal_the_library_and_decode_to_the_text(docs):
    path = byte_bpe.ranks_file()
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.ids == "clash"


def test_long_and_short_pieces_merge_alike():
    with open(byte_bpe.ranks_file(), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    pieces = [b" training", b"a", b"\xff\xfe", b"zzzzzzzzzzzzzzzz", "größer".encode(), b" unbelievably"]
    side_by_side = [tuple(np.frombuffer(p, dtype=np.int32)) for p in byte_bpe.ShortPieces(ranks).merge(pieces)]
    assert side_by_side == [byte_bpe.merge(p, ranks) for p in pieces]


def test_counts_equal_the_library(docs):
    path = token_counts.tokenizer_file()
    library = Tokenizer.from_file(path)
    rows = token_counts.token_counts(docs, path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode())


def test_whole_words_are_single_tokens():
    library = Tokenizer.from_file(token_counts.tokenizer_file())
    words = token_counts.whole_words(library)
    assert len(words) > 10_000 and "the" in words
    assert all(len(library.encode(w, add_special_tokens=False).ids) == 1 for w in words[::500])


def test_empty_tables(docs):
    path = byte_bpe.ranks_file()
    assert byte_bpe.encode(docs.limit(0), path).count() == 0
    assert token_counts.token_counts(docs.limit(0), token_counts.tokenizer_file()).count() == 0
    assert os.path.exists(path)


def test_batches_are_worked_on_in_small_parts(spark):
    texts = pa.array([None, "", *(f"made-up text {i} " * 1_000 for i in range(600))])
    found = list(byte_bpe.parts(texts))
    assert pa.concat_arrays(found).equals(texts) and len(found) > 4
    assert max(p.nbytes for p in found) < 1.1 * byte_bpe.PART_BYTES
    assert [len(p) for p in byte_bpe.parts(texts[:2])] == [2] and not list(byte_bpe.parts(texts[:0]))
    docs = spark.createDataFrame([(t,) for t in texts.to_pylist()], "text string").coalesce(1)
    path = byte_bpe.ranks_file()
    wrong = F.coalesce("text", F.lit("")) != F.decode("decoded", "UTF-8")
    assert byte_bpe.decode(byte_bpe.encode(docs, path), path).where(wrong | F.col("decoded").isNull()).count() == 0
