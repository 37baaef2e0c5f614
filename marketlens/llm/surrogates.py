"""Personal data in texts, replaced by keyed stand-ins of the same type, script and format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Titles before a name, several of them too.
_TITLE = (
    r"(?:Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Professor|Doctor|Sir|Rev|Herrn?|Frau|Fräulein|Monsieur|Madame|Mademoiselle|Mme|Mlle"
    r"|Señor(?:a|ita)?|Sra?|Srta|Doña|Doctora?|Profesora?|Господин|Госпожа|Доктор|Профессор)(?![\p{L}\p{M}])"
)
# Java's regular expressions recurse once for each repetition of a group, so groups that may repeat often are possessive.
_ONE_TITLE = rf"{_TITLE}(?:\.\s?|\s)"
TITLES = rf"(?:{_ONE_TITLE})++"
#: A word of a name, such as Smith-Jones, McDonald or O'Brien; initials and particles may stand before it.
_WORD = (
    rf"(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|zu|zur|ten|ter|bin|ibn|al) )*+(?:\p{{Lu}}\. ?)*+"
    rf"(?!{_TITLE})\p{{Lu}}(?:['’]\p{{Lu}})?[\p{{L}}\p{{M}}]++(?:['’-]\p{{Lu}}[\p{{L}}\p{{M}}]++)*+"
)
#: What counts as personal data. At each place of a text the first kind that fits wins.
KINDS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}+",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "card": r"(?<![\w-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<![\w(])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    # A match starts at the first of several titles, so that a long row of them is read once.
    "name": rf"(?<![\p{{L}}\p{{M}}])(?={_TITLE})(?<!(?<![\p{{L}}\p{{M}}]){_ONE_TITLE}){TITLES}{_WORD}(?: {_WORD})*+",
}
PATTERN = "|".join(KINDS.values()).replace(r"([ -]?)\d{4}\1\d{4}\1", r"(?<gap>[ -]?)\d{4}\k<gap>\d{4}\k<gap>")
#: Alphabets within which a character is replaced. Others, such as separators, stay.
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789")
#: Vowels that end a name stay, since they often tell its gender, as in Mario and Maria.
ENDINGS = ("aeiou", "аеиоуыэюяёії", "αεηιουω")
#: Letters of names, in groups of like sound so that stand-ins can be spoken. Others, such as the soft sign, stay.
_LETTERS = (
    *ENDINGS, "lmnr", "bcdfghkpstv", "jqwxyz", "àáâãäåæèéêëìíîïòóôõöøùúûüāăąēėęěīįōőœūůűų", "çćčďđðğłñńňŕřśşšșßťţțþýźżž",
    "лмнр", "бвгґджзйкпстфхцчшщ", "άέήίόύώ", "βγδζθκλμνξπρστφχψ",
)
NAME_LETTERS = _LETTERS + tuple(letters.replace("ß", "ẞ").upper() for letters in _LETTERS)


def _digest(key: str, *parts: Column) -> Column:
    """A keyed number below 2**52 for the given strings."""
    return F.conv(F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), *parts).cast("binary"), 256), 1, 13), 16, 10).cast("long")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _turn(text: Column, key: str, other: Column, alphabets: tuple[str, ...]) -> Column:
    """Moves every letter and digit of ``text`` within its alphabet, never to itself, by steps that ``other``, in any case, and the key fix."""

    def moved(char: Column, at: Column, start: Column) -> Column:
        own = F.filter(F.array(*map(F.lit, alphabets)), lambda letters: (char != "") & (F.instr(letters, char) > 0))
        step = lambda letters: _digest(key, start, at.cast("string")) % (F.length(letters) - 1)
        new = F.transform(own, lambda letters: F.substr(letters, ((F.instr(letters, char) + step(letters)) % F.length(letters) + 1).cast("int"), F.lit(1)))
        return F.coalesce(F.get(new, F.lit(0)), char)

    start = F.sha2(F.lower(other).cast("binary"), 256)
    return _once(start, lambda known: F.array_join(F.transform(F.split(text, ""), lambda char, at: moved(char, at, known)), ""))


def scramble(text: Column, key: str, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """Another string of the same format, a different one for each string of that format.

    The right half is moved by the left one, then the left half by the new
    right one. Both steps can be undone with the key, so no two strings meet,
    and the left half always changes.
    """
    half = F.ceil(F.length(text) / 2).cast("int")
    left, right = F.substr(text, F.lit(1), half), F.substr(text, half + 1)
    return _once(_turn(right, key, left, alphabets), lambda new: F.concat(_turn(left, key, new, alphabets), new))


def _luhn(number: Column) -> Column:
    """The Luhn sum of a card number's digits, modulo 10."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(number, r"\D", "")), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)))
    return F.aggregate(digits, F.lit(0), lambda a, b: a + b) % 10


def _card(card: Column, key: str) -> Column:
    """The issuer's digit stays, and the last digit makes the new number as valid as the old one."""
    body = F.concat(F.substring(card, 1, 1), scramble(F.substr(card, F.lit(2), F.length(card) - 2), key))
    check = (10 + _luhn(card) - _luhn(F.concat(body, F.lit("0")))) % 10
    return F.concat(body, check.cast("string"))


def _ip(address: Column, key: str) -> Column:
    part = lambda i: F.get(F.split(address, r"\."), F.lit(i)).cast("long")
    high, low = part(0) * 256 + part(1), part(2) * 256 + part(3)
    low = (low + _digest(key, high.cast("string"))) % 65536
    high = (high + 1 + _digest(key, low.cast("string")) % 65535) % 65536
    return F.concat_ws(".", *(F.floor(n).cast("string") for n in (high / 256, high % 256, low / 256, low % 256)))


def _email(address: Column, key: str) -> Column:
    """Name and domain are replaced on their own, so colleagues stay colleagues; ``example`` leads nowhere."""
    name, domain = F.substring_index(address, "@", 1), F.substring_index(address, "@", -1)
    return F.concat(scramble(name, key), F.lit("@"), scramble(F.lower(domain), key), F.lit(".example"))


def _name(word: Column, key: str) -> Column:
    """Another name of the same script, case and ending, a different one for each name.

    Only a word without any letter of ``NAME_LETTERS`` gets letters of its keyed hash.
    """
    ending = F.regexp_extract(word, f"(?i)(?u)(?<=.)[{''.join(ENDINGS)}]$", 0)
    body = F.substr(word, F.lit(1), F.length(word) - F.length(ending))
    hashed = F.initcap(F.translate(F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), word).cast("binary"), 256), 1, 16), "0123456789abcdef", "bcdfgklmnprstvza"))
    return _once(body, lambda old: _once(scramble(old, key, NAME_LETTERS), lambda new: F.when(new == old, hashed).otherwise(F.concat(new, ending))))


def _parts(match: Column) -> Column:
    """The words of a name without its titles, and what stands between them."""
    return F.split(F.substr(match, F.length(_titles(match)) + 1), r"(?<=[^\p{L}\p{M}])|(?=[^\p{L}\p{M}])")


def _titles(match: Column) -> Column:
    return F.regexp_extract(match, f"^(?:{TITLES})?", 0)


def _person(match: Column, key: str) -> Column:
    """Titles stay, and so does all that is no capitalized word."""
    return F.concat(_titles(match), F.array_join(F.transform(_parts(match), lambda w: F.when(w.rlike(r"^\p{Lu}"), _name(w, key)).otherwise(w)), ""))


def _mentions(found: str) -> Column:
    """A pattern for the names among the matches where they stand alone, also in capitals; NULL if there are none."""
    people = F.filter(found, lambda m: m.rlike(r"^\p{L}") & ~m.contains("@"))
    words = F.filter(F.flatten(F.transform(people, _parts)), lambda w: w.rlike(r"^\p{Lu}[\p{L}\p{M}]"))
    names = F.array_distinct(F.concat(words, F.transform(words, F.upper)))
    return F.when(F.size(names) > 0, F.concat(F.lit(r"(?<![\p{L}\p{M}])(?=\p{Lu})(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{M}])")))


def _stand_in(match: Column, key: str) -> Column:
    country = F.regexp_extract(match, r"^(\+\d{1,3}(?=\D))?", 0)
    return (
        F.when(match.contains("@"), _email(match, key))
        .when(match.rlike(r"^\p{L}"), _person(match, key))
        .when(match.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _ip(match, key))
        .when(match.rlike(r"^\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}$"), _card(match, key))
        .otherwise(F.concat(country, scramble(F.substr(match, F.length(country) + 1), key)))
    )


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all else stays as it is.

    The same datum gets the same stand-in everywhere, under one ``key``, and
    different ones never share one, because each replacement can be undone with
    the key. A name is found after a title, and then wherever its words
    stand in the same text. Names keep title, script and ending, which tell the
    gender. Names and addresses of any length are replaced whole. NULL texts
    stay NULL, and an empty table stays empty. ``count_col``, if given, is added with the
    number of places found; an existing column of that name is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != count_col]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(f"`{text_col}`").alias("text"))
    rows = rows.withColumn("found", F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))
    rows = rows.withColumn("pattern", F.concat(F.lit(f"{PATTERN}|"), _mentions("found")))
    rows = rows.withColumn("found", F.when(F.col("pattern").isNull(), F.col("found")).otherwise(F.regexp_extract_all("text", F.col("pattern"), F.lit(0))))
    gaps = F.when(F.col("pattern").isNull(), F.split("text", PATTERN)).otherwise(F.split("text", F.col("pattern")))
    parts = F.zip_with(gaps, "found", lambda gap, m: F.concat(gap, F.when(m.isNull(), "").otherwise(_stand_in(m, key))))
    rows = rows.withColumn("text", F.when(F.size("found") > 0, F.array_join(parts, "")).otherwise(F.col("text")))
    out = [(F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != count_col]
    return rows.select(*out, *([F.coalesce(F.size("found"), F.lit(0)).alias(count_col)] if count_col else []))


def document_surrogates(spark: SparkSession, base_path: str, key: str = "marketlens") -> DataFrame:
    """All documents with personal data replaced: ``doc_id``, ``text`` and the number of places, ``n_replaced``."""
    return with_surrogates(spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text"), key, count_col="n_replaced")
