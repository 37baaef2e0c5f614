"""Secrets in texts: known key formats, and strings too random to be words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds with a known form, in the order that breaks ties: pattern, the group whose length counts, fewest characters.
KNOWN = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Candidate strings for the entropy test: long runs that hold a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
#: Characters of a window, and the bits per character from which a window of each class is random.
#: About 98 of 100 random windows of a class reach its limit; the last one is for words, such as those with separators or a number at the end.
WINDOW = 20
HEX_BITS = 2.9
ONE_CASE_BITS = 3.4
MIXED_BITS = 3.7
WORDY_BITS = 3.9
#: Candidates that are no secrets: alphabets, placeholders and UUIDs.
ALLOWED = (
    r"(?i:abcdefghij|0123456789|example|sample|placeholder|changeme|xxxxxxxx)"
    r"|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
)


def _spans(found: str, pattern: str) -> Column:
    """Start and end of each string in ``found``, all the matches of ``pattern`` in ``text``, in code points."""
    lengths = F.zip_with(F.split("text", pattern), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(seen: Column, n: Column) -> Column:
        begin = seen["at"] + n["gap"]
        span = F.struct(begin.alias("start"), (begin + n["match"]).alias("end"))
        return F.when(n["match"].isNull(), seen).otherwise(F.struct((begin + n["match"]).alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans")))

    spans = F.aggregate(lengths, start, step, lambda seen: seen["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def _known_spans(kind: str, order: int) -> Column:
    """The spans of one known kind, from its matches in the column of that name; too short ones are left out."""
    pattern, group, least = KNOWN[kind]
    counted = F.when(F.size(kind) > 0, F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).otherwise(F.array().cast("array<string>"))
    spans = F.zip_with(_spans(kind, pattern), counted, lambda span, value: F.struct(
        span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"), F.lit(kind).alias("kind"), (F.length(value) >= least).alias("long")))
    return F.filter(spans, lambda span: span["long"])


def _marks(code: Column, after_digit: Column) -> dict[str, Column]:
    """What the character of an ASCII code tells about the class of its window; ``turn`` is a letter after a digit, unlike in ``word2024``."""
    digit, upper, lower = code.between(48, 57), code.between(65, 90), code.between(97, 122)
    return {"digit": digit, "turn": after_digit & (upper | lower), "upper": upper, "lower": lower, "sign": ~(digit | upper | lower), "past_f": code.between(71, 90) | code.between(103, 122)}


def _limit(has: dict[str, Column]) -> Column:
    """Bits per character from which a window is random, by the kinds of characters it has."""
    one_case = (has["upper"] != has["lower"]) & ~has["sign"]
    return (
        F.when(one_case & ~has["past_f"], HEX_BITS)
        .when(one_case & has["turn"], ONE_CASE_BITS)
        .when(has["upper"] & has["lower"] & has["turn"], MIXED_BITS)
        .otherwise(WORDY_BITS)
    )


def _hot(candidate: Column, window: int) -> Column:
    """The first and last character that windows of high entropy cover in ``candidate``, or -1 twice.

    One pass keeps the count of each character in the window and the sum of
    n·log2(n) over these counts, from which the entropy follows. A step takes
    one character in and lets one go, so it changes two counts. The class of a
    window, and with it the limit, follows from where each kind of character was
    last seen, so a key counts by its own class behind any prefix.
    """
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])
    codes = F.transform(F.split(candidate, ""), lambda c: F.ascii(c))
    given = F.zip_with(codes, F.concat(F.array_repeat(F.lit(-1), window), codes), lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    begin = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("at"), F.lit(-1).alias("first"), F.lit(-1).alias("last"),
                     *(F.lit(-window).alias(mark) for mark in _marks(F.lit(0), F.lit(False))))

    def step(seen: Column, c: Column) -> Column:
        gone = F.when(c["old"] >= 0, F.get(seen["counts"], c["old"])).otherwise(F.lit(0))
        here = F.get(seen["counts"], c["new"]) - (c["new"] == c["old"]).cast("int")
        total = (
            seen["sum"]
            - F.get(weight, gone) + F.get(weight, F.greatest(gone - 1, F.lit(0)))
            - F.get(weight, here) + F.get(weight, here + 1)
        )
        counts = F.transform(seen["counts"], lambda n, i: n + (i == c["new"]).cast("int") - (i == c["old"]).cast("int"))
        latest = {mark: F.when(found, seen["at"]).otherwise(seen[mark]) for mark, found in _marks(c["new"], seen["digit"] == seen["at"] - 1).items()}
        bits = F.lit(math.log2(window)) - total / window
        hot = (seen["at"] >= window - 1) & (bits >= HEX_BITS) & (bits >= _limit({mark: at > seen["at"] - window for mark, at in latest.items()}))
        return F.when(c["new"].isNull(), seen).otherwise(F.struct(
            counts.alias("counts"),
            total.alias("sum"),
            (seen["at"] + 1).alias("at"),
            F.when(hot & (seen["first"] < 0), seen["at"] - (window - 1)).otherwise(seen["first"]).alias("first"),
            F.when(hot, seen["at"] + 1).otherwise(seen["last"]).alias("last"),
            *(at.alias(mark) for mark, at in latest.items()),
        ))

    return F.aggregate(given, begin, step, lambda seen: F.struct(seen["first"].alias("first"), seen["last"].alias("last")))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """One row per document: ``id`` and its ``spans`` in reading order.

    A span has ``start``, ``end`` (code points, end exclusive) and ``kind``:

    * ``assign``, ``access``, ``hex``: the known forms of ``KNOWN``, each searched
      from the left without overlaps; matches that are too short are dropped
    * ``entropy``: the part of a long string of letters, digits and ``+/_=-``
      that windows of high Shannon entropy cover. Hexadecimal windows, those of
      one case with digits and mixed ones have their own limits. Strings that match ``allowed`` are left
      out, and so are parts inside a span of a known kind.

    A NULL or empty text has no span. Rows come back as often as given.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    for kind, (pattern, _, _) in KNOWN.items():
        rows = rows.withColumn(kind, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    rows = rows.withColumn("entropy", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
    of_kind = [_known_spans(kind, order) for order, kind in enumerate(KNOWN)]
    known = F.array_sort(F.concat(*of_kind))
    hot = F.zip_with(_spans("entropy", CANDIDATE), "entropy", lambda s, v: F.struct(
        s["start"].alias("start"), F.when(v.rlike(allowed), F.struct(F.lit(-1).alias("first"), F.lit(-1).alias("last"))).otherwise(_hot(v, WINDOW)).alias("hot")))
    random = F.transform(F.filter(hot, lambda s: s["hot"]["first"] >= 0), lambda s: F.struct(
        (s["start"] + s["hot"]["first"]).alias("start"), F.lit(len(KNOWN)).alias("order"), (s["start"] + s["hot"]["last"]).alias("end"), F.lit("entropy").alias("kind"), F.lit(True).alias("long")))
    both = rows.select("id", known.alias("known"), random.alias("random"))
    fresh = F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] <= r["start"]) & (r["end"] <= k["end"])))
    spans = F.array_sort(F.concat("known", fresh))
    return both.select("id", F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base_path: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, a digest of their spans, and all spans as text.

    A span reads ``kind:start:end``. ``base_sha256`` is taken over the spans of
    the known kinds only.
    """
    found = secret_spans(spark.read.parquet(f"{base_path}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select(
        F.col("id").alias("doc_id"), *map(count, KNOWN), F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
