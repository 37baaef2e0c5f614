"""Token counts of texts under a word-level BPE tokenizer, with most words counted whole."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Tokens above which a document counts as too long for one training sequence.
TOKEN_LIMIT = 2048
#: Word counts that a task remembers; beyond that it starts afresh from the proven words.
REMEMBERED = 400_000
#: The tokenizer's own split of a normalized text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: The same split for lower-case ASCII text, where it takes half the time.
ASCII_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+"


def whole_words(tokenizer: Tokenizer, suffix: str = "</w>") -> list[str]:
    """The vocabulary strings that are words of their own and encode alone as one token.

    An entry may be out of reach of the merges, or be split into several words
    or changed by normalization. So each candidate is encoded once, and only
    those that come back as exactly their own id are taken.
    """
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    words = {entry.removesuffix(suffix): id_ for entry, id_ in vocabulary.items() if entry.endswith(suffix)}
    words.pop("", None)
    letters = [word for word in words if word.isascii() and word == word.lower()]
    encoded = tokenizer.encode_batch_fast(letters, add_special_tokens=False)
    return [word for word, e in zip(letters, encoded) if e.ids == [words[word]]]


class Counter:
    """Counts the tokens of whole texts as ``tokenizer`` would encode them.

    Words proven to be one token are looked up; the others are merged by the
    tokenizer, each once while it is remembered.
    """

    def __init__(self, tokenizer: Tokenizer, whole: Iterable[str]):
        self.tokenizer, self.whole = tokenizer, dict.fromkeys(whole, 1)
        self.known = dict(self.whole)
        self.words, self.ascii_words = regex.compile(WORD_PATTERN).findall, re.compile(ASCII_PATTERN, re.ASCII).findall
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; 0 for NULL or an empty text. A special token inside a text is one token."""
        extra, split = [], []
        for text in texts:
            parts = self.special.split(text) if text and self.special else [text or ""]
            extra.append(len(parts) - 1)
            split.append(self._split(text or "") if len(parts) == 1 else [word for part in parts for word in self._split(part)])
        missing = list(set(chain.from_iterable(split)).difference(self.known))
        if len(self.known) + len(missing) > REMEMBERED:
            self.known = dict(self.whole)
            missing = list(set(chain.from_iterable(split)).difference(self.known))
        self.known.update(zip(missing, map(self._merge, missing)))
        return [n + sum(map(self.known.__getitem__, words)) for n, words in zip(extra, split)]

    def _split(self, text: str) -> list[str]:
        """The words of a text in the tokenizer's normal form, which for ASCII is lower case (white space goes anyway)."""
        return self.ascii_words(text.lower()) if text.isascii() else self.words(self.tokenizer.normalizer.normalize_str(text))

    def _merge(self, word: str) -> int:
        """Tokens of one word. Printable ASCII stands for itself; other bytes first get the letters that the vocabulary has for them."""
        if word.isascii() and word.isprintable():
            return len(self.tokenizer.model.tokenize(word))
        return sum(len(self.tokenizer.model.tokenize(part)) for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word))


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, UTF-8 ``n_bytes`` and tokens ``n_tokens`` of each document's whole text.

    Counts are those of the tokenizers library without begin, end or padding
    tokens and without truncation. A NULL or empty text has none. Rows come
    back as often as given, whatever their id. The tokenizer file, whose size is
    that of its vocabulary, is read on the driver and sent to the tasks
    together with the words proven there to be one token.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((content, whole_words(Tokenizer.from_str(content))))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        json, whole = shared.value
        counter = Counter(Tokenizer.from_str(json), whole)
        for texts in batches:
            yield pd.Series([n for i in range(0, len(texts), 500) for n in counter.count(texts[i : i + 500])], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_bytes"), count(F.col(text_col)).alias("n_tokens"))


def tokenizer_file(folder: str | None = None) -> str:
    """The 49k word-level tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Size of every document: ``doc_id``, ``n_bytes``, ``n_tokens`` and whether it is ``over_limit``."""
    counts = token_counts(spark.read.parquet(f"{base_path}/documents.parquet"), tokenizer_file())
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
