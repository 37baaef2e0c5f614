"""Byte-level BPE: whole texts to token ids and back, by the ranks of a vocabulary file."""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pieces of a text that are merged on their own: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a task remembers; beyond that it starts afresh.
REMEMBERED = 400_000
#: Bytes of texts or ids, about, that are worked on together; the lists for more would fill the memory.
PART_BYTES = 1 << 21

_NEVER = 1 << 62


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 and number. A token's rank is its id."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The ids of one piece: join the neighbours of lowest rank, the leftmost first, while any may be joined.

    A segment tree over the byte positions holds, for each part, the rank of
    the part joined with its right neighbour. Its top is the next pair to
    merge. A merge changes three leaves, so a piece of n bytes takes about
    n log n steps however long it is.
    """
    n = len(piece)
    size = 1 << max(n - 1, 1).bit_length()
    tree = [_NEVER] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(i: int, value: int) -> None:
        node = size + i
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    def rank_at(i: int) -> int:
        middle = after[i]
        rank = ranks.get(piece[i : after[middle]]) if middle < n else None
        return _NEVER if rank is None else rank * size + i

    while tree[1] != _NEVER:
        i = tree[1] & (size - 1)
        joined = after[i]
        after[i] = after[joined]
        if after[i] < n:
            before[after[i]] = i
        put(joined, _NEVER)
        put(i, rank_at(i))
        if before[i] >= 0:
            put(before[i], rank_at(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return tuple(ids)


class ShortPieces:
    """Merges many short pieces at once: their segment trees lie side by side as rows of one array."""

    LEAVES = 16

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array([*sorted(pairs), _NEVER], dtype=np.int64)
        self.joined = np.array([*(pairs[p] for p in self.pairs[:-1].tolist()), 0], dtype=np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def _leaf(self, left: np.ndarray, right: np.ndarray, i: np.ndarray) -> np.ndarray:
        """The tree's entry for the pair at ``i``; a right part of -1 stands for the end of the piece."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where((right >= 0) & (self.pairs[at] == pair), self.joined[at] * self.LEAVES + i, _NEVER)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece of at most ``LEAVES`` bytes, as ``merge`` gives them, packed as 32-bit numbers."""
        n, leaves = len(pieces), self.LEAVES
        length = np.fromiter(map(len, pieces), np.int64, n)
        inside = np.arange(leaves) < length[:, None]
        ids = np.full((n, leaves + 1), -1, dtype=np.int64)
        ids[:, :-1][inside] = self.bytes[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.minimum(np.arange(1, leaves + 1), length[:, None])
        before = np.tile(np.arange(-1, leaves), (n, 1))
        ids[np.arange(n), length] = -1
        tree = np.full((n, 2 * leaves), _NEVER, dtype=np.int64)
        pair = inside & (np.arange(1, leaves + 1) < length[:, None])
        row, i = np.nonzero(pair)
        tree[row, leaves + i] = self._leaf(ids[row, i], ids[row, i + 1], i)
        for node in range(leaves - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        row = np.arange(n)
        while True:
            row = row[tree[row, 1] != _NEVER]
            if not len(row):
                break
            top = tree[row, 1]
            i, new = top % leaves, top // leaves
            gone = after[row, i]
            right, left = after[row, gone], before[row, i]
            ids[row, i], ids[row, gone] = new, -1
            after[row, i] = right
            before[row, right] = i
            tree[row, leaves + gone] = _NEVER
            tree[row, leaves + i] = self._leaf(new, np.where(right < length[row], ids[row, right], -1), i)
            some = left >= 0
            tree[row[some], leaves + left[some]] = self._leaf(ids[row[some], left[some]], new[some], left[some])
            flat, start = tree.reshape(-1), row * (2 * leaves)
            node = np.stack([gone, i, np.where(some, left, i)]) + leaves
            while node[0, 0] > 1:
                child = start + (node & -2)
                node >>= 1
                flat[start + node] = np.minimum(flat.take(child), flat.take(child + 1))
        live = ids[:, :-1] >= 0
        flat, ends = ids[:, :-1][live].astype(np.int32).tobytes(), (4 * np.cumsum(live.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts piece by piece, merging each piece once while it is remembered."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pieces = ranks, regex.compile(pattern).findall
        self.short, self.known = ShortPieces(ranks), {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of whole texts, packed as 32-bit numbers; none for NULL or an empty text."""
        split = [self.pieces(t) if t else [] for t in texts]
        missing = list(set(chain.from_iterable(split)).difference(self.known))
        if len(self.known) + len(missing) > REMEMBERED:
            self.known = {}
            missing = list(set(chain.from_iterable(split)))
        data = [piece.encode() for piece in missing]
        short = [i for i, d in enumerate(data) if len(d) <= ShortPieces.LEAVES]
        for i in range(0, len(short), 4_096):
            some = short[i : i + 4_096]
            self.known.update(zip([missing[k] for k in some], self.short.merge([data[k] for k in some])))
        long = ((piece, merge(d, self.ranks)) for piece, d in zip(missing, data) if len(d) > ShortPieces.LEAVES)
        self.known.update((piece, np.array(ids, dtype=np.int32).tobytes()) for piece, ids in long)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


def parts(column: pa.Array) -> Iterator[pa.Array]:
    """The rows of ``column`` in slices of about ``PART_BYTES`` each, by the mean size of a row."""
    rows = max(1, len(column) * PART_BYTES // max(column.nbytes, 1))
    return (column.slice(start, rows) for start in range(0, len(column), rows))


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ids of ``text_col``, an array of ints, as ``ids_col``.

    Every match of ``pattern`` is merged separately; strings that look like
    special tokens are ordinary text. NULL and empty texts get an empty array.
    An existing column ``ids_col`` is replaced. The ranks file is read on the
    driver and sent to the tasks; its size is that of the vocabulary.
    """
    ranks_file = docs.sparkSession.sparkContext.broadcast(_content(ranks_path))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(read_ranks(ranks_file.value), pattern)
        for texts in chain.from_iterable(map(parts, batches)):
            packed = encoder.encode(texts.to_pylist())
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def decode(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids_col`` stands for as ``bytes_col``; NULL ids give NULL.

    The bytes are those of the encoded text. An id outside the vocabulary
    fails the job.
    """
    ranks_file = docs.sparkSession.sparkContext.broadcast(_content(ranks_path))

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = read_ranks(ranks_file.value)
        tokens = np.full(max(ranks.values()) + 1, None, dtype=object)
        for token, rank in ranks.items():
            tokens[rank] = token
        for ids in chain.from_iterable(map(parts, batches)):
            found = tokens[ids.flatten().to_numpy(zero_copy_only=False)]
            ends = np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())])
            yield pa.array([b"".join(found[a:b]) if known else None for a, b, known in zip(ends, ends[1:], ids.is_valid().to_pylist())], pa.binary())

    return docs.withColumn(bytes_col, data(F.col(ids_col)))


def _content(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def ranks_file(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_round_trip(spark: SparkSession, base_path: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by one space)
    and ``decoded_sha256``. A NULL text counts as empty.
    """
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, ranks_file()).drop("text"), ranks_file())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
