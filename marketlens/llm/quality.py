"""Quality rules: simple text statistics, then likeness to trusted text by hashed n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.scalars import with_row

#: Fewest words of a document, and the percentage of its words that repeated windows may cover.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Words of a window that counts as repeated.
WINDOW_WORDS = 8
#: Hash buckets of word features, and the count that every bucket has from the start.
BUCKETS = 1 << 15
PRIOR = 1.0
#: Trusted documents that the target distribution is fitted on, at most: those of the smallest id hashes.
TRUSTED_DOCUMENTS = 20_000
#: Mean log-likelihood ratio per feature below which a document is rejected.
MIN_RATIO = -0.25

_SPACE = r"[\x20\x09-\x0D]+"


def _neighbours(hashes: str, apart: int) -> Column:
    """A hash of each element together with the one ``apart`` places after it."""
    count = F.greatest(F.size(hashes) - apart, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, apart + 1, count), lambda a, b: F.xxhash64(a, b))


def _with_words(rows: DataFrame) -> DataFrame:
    """Adds ``words`` and ``pairs``: hashes of the words of ``text`` and of its pairs of neighbours."""
    words = F.array_remove(F.split("text", _SPACE), "")
    return rows.withColumn("words", F.transform(words, lambda w: F.xxhash64(w))).withColumn("pairs", _neighbours("words", 1))


def _bucket(feature: Column) -> Column:
    return F.pmod(feature, F.lit(BUCKETS))


def trusted_ids(labels: DataFrame, id_col: str = "doc_id", most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of documents labelled good and not toxic: ``most`` of them, those with the smallest id hashes."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col(id_col).isNotNull())
    return good.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(most)


def likeness(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row, ``ratios``: for each bucket the log ratio of its share in trusted text to that in all text.

    Words and pairs of neighbouring words of every document are counted by
    hash bucket. Both distributions are smoothed by ``PRIOR`` counts a bucket
    at the size of the trusted text, so a bucket that is rare there says
    little. Without trusted text, or without any text, all ratios are 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = rows.join(F.broadcast(trusted.select("id", F.lit(True).alias("good"))), "id", "left")
    features = _with_words(marked).select("good", F.explode(F.concat("words", "pairs")).alias("feature"))
    counts = features.groupBy(_bucket(F.col("feature")).alias("bucket")).agg(F.count(F.lit(1)).alias("raw"), F.count("good").alias("target"))
    every = docs.sparkSession.range(BUCKETS).join(counts, F.col("id") == F.col("bucket"), "left").na.fill(0, ["raw", "target"])
    one = every.agg(
        F.array_sort(F.collect_list(F.struct("id", "raw", "target"))).alias("buckets"),
        F.sum("target").alias("targets"),
        F.greatest(F.sum("raw"), F.lit(1)).alias("raws"),
    )
    expected = lambda b: b["raw"] * F.col("targets") / F.col("raws")
    return one.select(F.transform("buckets", lambda b: F.log((b["target"] + PRIOR) / (expected(b) + PRIOR))).alias("ratios"))


def _judged(rows: DataFrame, ratios: DataFrame, carried: str, min_ratio: float) -> DataFrame:
    """The statistics and the verdict of each ``text`` in ``rows``, beside the column ``carried``."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.regexp_replace(line, _SPACE, "")) > 0)
    base = with_row(_with_words(rows), ratios).select(
        carried,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", _SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.aggregate(F.concat("words", "pairs"), F.lit(0.0), lambda total, f: total + F.get("ratios", _bucket(f).cast("int"))).alias("total"),
        _neighbours("pairs", 2).alias("fours"),
    ).withColumn("windows", _neighbours("fours", 4))
    repeated = F.size("windows") != F.size(F.array_distinct("windows"))
    placed = F.array_sort(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    base = base.withColumn("placed", F.when(repeated, placed))
    same = lambda a, b: F.coalesce(F.get("placed", a)["window"] == F.get("placed", b)["window"], F.lit(False))
    twice = F.filter("placed", lambda w, i: same(i, i - 1) | same(i, i + 1))
    base = base.withColumn("starts", F.array_sort(F.transform(twice, lambda w: w["at"])))
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda seen, at: F.struct((seen["words"] + F.least(at - seen["last"], F.lit(WINDOW_WORDS))).alias("words"), at.alias("last")),
        lambda seen: seen["words"],
    )
    counted = base.select(
        carried, "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        (F.col("total") / F.greatest(2 * F.col("n_words") - 1, F.lit(1))).alias("ratio"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))

def quality_rules(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row per document with its statistics and the verdict ``kept``.

    Words are runs of characters other than ASCII white space.

    * ``n_words``; ``word_chars``: code points in words
    * ``n_symbols``: characters out of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in windows of 8 words that the text holds twice or more
    * ``base_failed``: under 20 words, or over 30 % of the words repeated
    * ``ratio``: mean log-likelihood ratio, over words and pairs of neighbouring
      words, between trusted text and all text (see ``likeness``)
    * ``kept``: not ``base_failed``, and ``ratio`` at least ``min_ratio``

    ``trusted`` has the ``id`` of the trusted documents, few enough to broadcast.
    NULL and empty texts have no word and fail. Repeated rows come back as often
    as given, also those with a NULL id. An empty table gives none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return _judged(rows, likeness(docs, trusted, id_col, text_col), "id", min_ratio)


def keep_good(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, all columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    judged = _judged(rows, likeness(docs, trusted, id_col, text_col), "row", min_ratio)
    # A plain filter would be moved below the statistics, where each use of a word list computes it anew.
    kept = judged.select(F.explode_outer(F.when(F.col("kept"), F.array("row"))).alias("row"))
    return kept.where(F.col("row").isNotNull()).select("row.*")


def document_quality(spark: SparkSession, base_path: str) -> DataFrame:
    """Quality statistics and verdict of every document, by its ``doc_id``."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet")
    trusted = trusted_ids(spark.read.parquet(f"{base_path}/labels.parquet"))
    return quality_rules(docs, trusted).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )
