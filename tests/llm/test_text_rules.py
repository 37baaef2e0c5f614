"""Quality rules, secrets, surrogates, languages, source mixing and URL lists on small made-up rows."""

import random
import re
from collections import Counter
from datetime import datetime
from urllib.parse import urlsplit

import pytest
import regex
from pyspark.sql import functions as F

from marketlens.llm import language, mixing, quality, secret_spans, surrogates, url_lists

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    rng = random.Random(1)
    plain = [" ".join(rng.choice("the river runs past an old stone mill and then on to sea".split()) for _ in range(60)) for _ in range(30)]
    return plain + [None, "", "\n \n", "few words", "a b c d e f g h\n" * 9, plain[0] + "\n" + plain[0], "x### " * 40, "last\x0bline\x85 here"]


def test_quality_statistics_equal_plain_counting(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    trusted = spark.createDataFrame([(i,) for i in range(20)], "id long")
    rows = {r.id: r for r in quality.quality_rules(docs, trusted).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {p for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for p in range(k, k + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    kept = quality.keep_good(docs, trusted)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept} >= set(range(30))
    assert quality.quality_rules(docs.limit(0), trusted).count() == 0


def test_secret_spans(spark):
    texts = [  # made-up credentials
        "😀 token = 'a.b' token: abcdef1234 PassWord='x'", None, "",
        "AKIA" + "A1" * 8 + " AKIASHORT " + "0f" * 12 + " 0f0f",
        "key zQ8vK2mX9pL4nR7tB1wY6cD3 and EXAMPLEzQ8vK2mX9pL4nR7tB1wY6cD3 and averyveryverylongplainword1",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.id: [(s.kind, texts[r.id][s.start : s.end]) for s in r.spans] for r in secret_spans.secret_spans(docs).collect()}
    assert found[0] == [("assign", "token: abcdef1234")]
    assert found[1] == found[2] == []
    assert found[3] == [("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12)]
    assert found[4] == [("entropy", "zQ8vK2mX9pL4nR7tB1wY6cD3")]


def test_base_secrets_equal_a_plain_search(spark):
    rng = random.Random(7)
    parts = ["password", "API_key", "apikey", "token", "Secret", "=", ":", " ", '"', "'", "abc", "abcdef1", "AKIA", "A1B2C3D4E5F6G7H8", "0f" * 12, "9", "é", "\n", "."]  # made-up credentials
    texts = ["".join(rng.choice(parts) for _ in range(30)) for _ in range(1_500)]
    kinds = {
        "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 6),
        "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
    }
    want = {i: {(*m.span(), k) for k, (p, group, least) in kinds.items() for m in p.finditer(t) if len(m[group]) >= least} for i, t in enumerate(texts)}
    rows = secret_spans.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.id: {(s.start, s.end, s.kind) for s in r.spans if s.kind in kinds} for r in rows} == want


def test_random_keys_of_every_class_are_found(spark):
    rng = random.Random(4)  # made-up keys
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    classes = {"hex": digits + "ABCDEF", "base32": lower.upper() + "234567", "lower": lower + digits, "base64": lower + lower.upper() + digits + "+/"}
    rows = [(name, before + "".join(rng.choices(letters, k=size))) for name, letters in classes.items() for before in ("", "sig=") for size in (20, 32) for _ in range(100)]
    docs = spark.createDataFrame([(i, f"see {key} there") for i, (_, key) in enumerate(rows)], "doc_id long, text string")
    found = Counter(rows[r.id][0] for r in secret_spans.secret_spans(docs).collect() if r.spans)
    assert all(found[name] >= 0.95 * 400 for name in classes), found
    plain = ["see my-summer-holiday-in-the-mountains-2024 there", "internationalization2024", "order_12345678901234567890"]
    docs = spark.createDataFrame(list(enumerate(plain)), "doc_id long, text string")
    assert not any(r.spans for r in secret_spans.secret_spans(docs).collect())


def test_surrogates_keep_type_and_identity(spark):
    texts = [  # made-up personal data
        "Mail a.b@mail9.example.com or c@x.org, a.b@mail9.example.com. IP 10.0.0.1. Call +1 (988) 555-2485.",
        "Mrs. Anna Smith met Mr. Smith and Mr. Jones. Card 4111 1111 1111 1111, again a.b@mail9.example.com.",
        None, "", "Version 4.0 of 2024 costs 12,000.50 (v1.2.3).",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "found long, text string")
    new = {r.found: r.text for r in surrogates.with_surrogates(docs, "key").collect()}
    assert new[2] is None and new[3] == "" and new[4] == texts[4]
    mail = re.findall(r"[\w.]+@[\w.]+\w", new[0])
    assert mail[0] == mail[2] != mail[1] and mail[0] in new[1]
    assert re.search(r"IP \d+\.\d+\.\d+\.\d+\. Call \+1 \(\d{3}\) \d{3}-\d{4}\.$", new[0])
    assert not any(old in new[0] + new[1] for old in ("a.b@", "10.0.0.1", "555-2485", "Smith", "Jones", "4111 1111 1111"))
    first, second, third = re.search(r"Mrs\. \w+ (\w+) met Mr\. (\w+) and Mr\. (\w+)\.", new[1]).groups()
    assert first == second != third


def test_names_are_replaced_wherever_they_stand(spark):
    texts = [  # made-up people
        "Mr. John Smith came. Smith said: JOHN! Blacksmith", "Mr. Smith-Jones saw Smith's dog.", "Mr. McDonald, Mr. O'Brien and Dr. Smith met.",
        "Herr Prof. Dr. von Müller kam. Müller ging.", "Mrs. Mary Ann Lee Cooper and Mr. J. R. Hill sat on a hill.", "Smith alone",
    ]
    new = [r.text for r in surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "key").orderBy("id").collect()]
    first, family, again, called = re.fullmatch(r"Mr\. (\w+) (\w+) came\. (\w+) said: (\w+)! Blacksmith", new[0]).groups()
    assert family == again != "Smith" and called == first.upper() != "JOHN"
    assert re.fullmatch(rf"Mr\. {family}-\w+ saw {family}'s dog\.", new[1])
    assert re.fullmatch(rf"Mr\. \w+, Mr\. \w'\w+ and Dr\. {family} met\.", new[2])
    assert re.fullmatch(r"Herr Prof\. Dr\. von (\w+) kam\. \1 ging\.", new[3])
    assert re.fullmatch(r"Mrs\. \w+ \w+ \w+ \w+ and Mr\. \w\. \w\. \w+ sat on a hill\.", new[4])
    assert not re.search("Jones|McDonald|Brien|Müller|Mary|Ann|Lee|Cooper|Hill", " ".join(new)) and new[5] == texts[5]


def test_long_repetitions_are_read_to_their_end(spark):
    texts = {  # made-up people and addresses, repeated as in broken or hostile pages
        "Mr. " * 250_000: 0, "Mr. Smith" + "-Smith" * 150_000: 1, "jo@" + "a." * 20_000 + "com": 1, "jo@" + "a." * 500_000 + "com": 1,
        "jo@" + "a." * 500_000: 0, "Mr. " + "van " * 250_000: 0, "Mrs. Ann " + "Smith " * 20_000: 1, "Mr. " + "J. " * 300_000: 0,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)
    rows = surrogates.with_surrogates(docs, "key", count_col="places").select("id", "places", F.col("text").contains("Smith").alias("left")).collect()
    assert {r.id: r.places for r in rows} == dict(enumerate(texts.values())) and not any(r.left for r in rows)


def test_personal_data_is_found_where_a_plain_search_finds_it(spark):
    rng = random.Random(8)
    parts = [  # made-up people, addresses and numbers, put together at random
        "Mr.", "Mrs. ", "Dr", "Herr ", "Prof. ", "Smith", "O'Brien", "McDonald", "-Jones", "J.", "R. ", "van ", "von", "the ", " ", " ", ", ", ".", "jo@x.org", "@", "a.b",
        "10.0.0.1", "1.2.3", "4111 1111 1111 1111", "+1 (988) 555-2485", "555-2485", "123-45-6789", "Larsen", "\n", "Smith's",
    ]
    texts = ["".join(rng.choice(parts) for _ in range(25)) for _ in range(2_000)]
    found = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", F.regexp_extract_all("text", F.lit(surrogates.PATTERN), F.lit(0)).alias("f"))
    plain = regex.compile(surrogates.PATTERN.replace(r"\k<gap>", "(?P=gap)"))
    assert {r.id: r.f for r in found.collect()} == {i: [m[0] for m in plain.finditer(t)] for i, t in enumerate(texts)}


def test_names_stay_distinct_across_texts(spark):
    syllables = ["an", "bel", "cor", "da", "es", "fin", "go", "hul", "ir", "jo", "ka", "lem"]  # made-up names
    names = [(a + b + c).capitalize() for a in syllables for b in syllables for c in syllables] + ["Иванов", "Иванова", "Петров", "Μαρία", "Müller", "Li", "Lo", "Աննա"]
    texts = [f"Mr. {name} met Mrs. {other}." for name, other in zip(names, names[1:] + names[:1])]
    rows = surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "key").collect()
    new = {r.id: re.fullmatch(r"Mr\. (\w+) met Mrs\. (\w+)\.", r.text).groups() for r in rows}
    assert len({first for first, _ in new.values()}) == len(set(names))
    assert all(new[i][1] == new[(i + 1) % len(names)][0] and new[i][0] != name for i, name in enumerate(names))


def test_scramble_never_maps_two_to_one(spark):
    numbers = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("old"))
    changed = numbers.select("old", surrogates.scramble(F.col("old"), "key").alias("new"))
    assert changed.select("new").distinct().count() == 10_000
    assert changed.where("new = old or not new rlike '^[0-9]{4}$'").count() == 0


def test_route_repeats_as_little_as_possible():
    assert mixing.route([100, 50], [[0, 1], [1]], [120, 90]) == [[100, 60, 0], [50, 0, 0]]
    # The shared pattern gives way to the source that nothing else can fill.
    assert mixing.route([10, 10], [[0, 1], [0]], [10, 10]) == [[10, 0, 0], [10, 0, 0]]


def _cheapest(capacity, members, quotas):
    """The most words that can flow, and the least number of repeated ones, by trying all ways word by word."""
    states = {tuple(quotas): 0}
    for pattern, sources in zip(capacity, members):
        for use in range(3):
            for _ in range(pattern):
                for left, cost in list(states.items()):
                    for s in sources:
                        if left[s]:
                            after = (*left[:s], left[s] - 1, *left[s + 1 :])
                            states[after] = min(states.get(after, 10**9), cost + 10**use)
    least = min(map(sum, states))
    return sum(quotas) - least, min(cost for left, cost in states.items() if sum(left) == least)


def test_route_equals_an_exhaustive_search():
    rng = random.Random(6)
    for _ in range(60):
        sources = rng.randint(1, 3)
        members = [sorted(rng.sample(range(sources), rng.randint(1, sources))) for _ in range(rng.randint(1, 3))]
        capacity, quotas = [rng.randint(1, 3) for _ in members], [rng.randint(0, 5) for _ in range(sources)]
        uses = mixing.route(capacity, members, quotas)
        found = sum(map(sum, uses)), sum(w * 10**use for row in uses for use, w in enumerate(row))
        assert found == _cheapest(capacity, members, quotas), (capacity, members, quotas)


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 50), (None, 5)], "source string, size long")
    targets = {r.source: r.target for r in mixing.capped_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 30, "b": 80, "c": 40, None: 15})


def test_shared_documents_serve_both_sources(spark):
    rows = [(1, i, p) for i, p in enumerate([["a"], ["a", "b"], ["a", "b"], ["b"], ["c"]] * 40)]
    docs = spark.createDataFrame(rows, "size long, hash long, pattern array<string>").withColumn("hash", F.shiftrightunsigned(F.xxhash64("hash"), 1))
    targets = spark.createDataFrame([("a", 100.0), ("b", 60.0), ("c", 100.0)], "source string, target double")
    times = mixing.with_times(docs, mixing.plan_mix(docs, targets)).groupBy("pattern").agg(F.sum("times").alias("n")).collect()
    assert {tuple(r.pattern): r.n for r in times} == {("a",): 40, ("a", "b"): 80, ("b",): 40, ("c",): 100}


def test_any_number_of_sources_meets_its_targets(spark):
    n = F.col("id")
    docs = spark.range(360_000).select(n.alias("doc_id"), F.when(n % 3 == 0, "w w").otherwise("w w w").alias("text"), F.format_string("s%06d", (n % 120_000)).alias("source"))
    found = mixing.mix_by_source(docs).groupBy("source_size", "target").agg(F.count("*").alias("rows"), F.sum(F.col("size") * F.col("times")).alias("taken")).collect()
    assert sum(r.rows for r in found) == 360_000 and len(found) == 3
    assert all(abs(r["taken"] / (r.rows / 3) - r.target) <= 3 for r in found)


def test_mix_comes_near_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice(["a", "b", "c", None])) for i in range(600)] + [(700, None, "a"), (701, "", "b"), (5, "w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(map(tuple, mixing.mix_by_source(docs).collect())) for _ in range(2))
    assert first == again and len(first) == len(rows)
    taken = Counter()
    for _, size, source_size, target, times in first:
        taken[source_size, target] += size * times
        assert 0 <= times <= 3
    assert all(abs(n - target) <= 5 for (_, target), n in taken.items())
    repeated = mixing.repeat_by_mix(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(r[4] for r in first)
    assert mixing.mix_by_source(docs.limit(0)).count() == mixing.repeat_by_mix(docs.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    words = {"en": "the and of with from this that have", "de": "der und die mit von dieser nicht haben", "es": "el y los con de este que tienen", "fr": "le et les avec des cette que nous"}
    make = lambda lang, n: " ".join(rng.choice(words[lang].split()) for _ in range(n))
    docs = spark.createDataFrame([(i, make(lang, 30), lang) for i, lang in enumerate(list(words) * 25)] + [(900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    held = spark.createDataFrame([(i, make(lang, 12).upper(), lang) for i, lang in enumerate(list(words) * 10)] + [(50, None, "und"), (51, "12 !?", "und"), (52, "", "und")], docs.schema)
    found = held.select("lang", language.identify(held, model).alias("p")).select("lang", "p.lang", "p.score").collect()
    assert all(r[0] == r[1] and 0 <= r[2] <= 1 for r in found)
    assert language.fit_languages(docs.where("doc_id >= 900")) is None


def test_lists_count_only_while_active(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = spark.createDataFrame([
        ("ads", "Example.com/", True, day(5)), ("ads", "example.com", False, day(10)), ("ads", "example.com", True, day(20)),
        ("spam", "https://shop.test/sale", True, day(1)), ("spam", None, True, day(1)),
    ], "list string, rule string, listed boolean, at timestamp")
    cases = [
        ("http://a.example.com/x", 4, []), ("http://a.example.com/x", 5, ["ads"]), ("http://a.example.com/x", 10, []), ("https://EXAMPLE.com:80", 25, ["ads"]),
        ("http://notexample.com/", 6, []), ("http://shop.test/sale/1?q#f", 2, ["spam"]), ("http://shop.test/sales", 2, []), (None, 6, []), ("no url", 6, []),
        ("http://a.example.com/x", 5, ["ads"]),
    ]
    captures = spark.createDataFrame([(i, url, day(d), "old") for i, (url, d, _) in enumerate(cases)], "at long, url string, fetched_at timestamp, lists string")
    rows = {r["at"]: r for r in url_lists.listed_captures(captures, entries).collect()}
    assert [rows[i].lists for i in range(len(cases))] == [lists for _, _, lists in cases]
    assert all(r.blocked == bool(r.lists) for r in rows.values())


def test_lists_of_addresses_and_dotted_domains(spark):
    rules = ["[2001:DB8::1]", "2001:db8::2", "[2001:db8::3]:81", "dotted.test.", "dotted2.test.:81", "10.0.0.1"]
    entries = spark.createDataFrame([(rule, rule, True, datetime(2024, 1, 1)) for rule in rules], "list string, rule string, listed boolean, at timestamp")
    cases = {
        "http://[2001:db8::1]/x": 1, "http://[2001:db8::1]:8080/x": 1, "http://[2001:DB8::2]": 1, "http://[2001:db8::3]:81/": 1, "http://[2001:db8::3]/": 0,
        "http://[2001:db8::4]/": 0, "http://www.dotted.test/": 1, "http://dotted.test.:80/": 1, "http://dotted2.test:81/": 1, "http://dotted2.test./": 0, "http://10.0.0.1/a": 1,
    }
    captures = spark.createDataFrame([(url, datetime(2024, 1, 2)) for url in cases], "url string, fetched_at timestamp")
    assert {r.url: len(r.lists) for r in url_lists.listed_captures(captures, entries).collect()} == cases


def _plainly_listed(url, at, entries):
    """The lists that cover a URL, entry by entry: the last entry of each list and rule up to the moment decides."""
    parts, found = urlsplit(url), set()
    for name, rule in {(e[0], e[1]) for e in entries}:
        before = [(e[3], e[2]) for e in entries if e[:2] == (name, rule) and e[3] <= at]
        host, _, path = rule.partition("/")
        covers = parts.path == f"/{path}" or parts.path.startswith(f"/{path}/") if path else True
        same = parts.hostname == host or not path and parts.hostname.endswith(f".{host}")
        if before and max(before)[1] and covers and same:
            found.add(name)
    return sorted(found)


def test_lists_equal_a_plain_search(spark):
    rng = random.Random(9)
    hosts, day = ["a.test", "b.a.test", "c.b.a.test", "test", "other.org"], lambda: datetime(2024, 1, rng.randint(1, 28))
    place = lambda: rng.choice(hosts) + rng.choice(["", "/x", "/x/y", "/xy"])
    entries = [(rng.choice("pqr"), place(), rng.random() < 0.6, day()) for _ in range(150)]
    cases = [(i, f"https://{place()}", day()) for i in range(400)]
    captures = spark.createDataFrame(cases, "id long, url string, fetched_at timestamp")
    found = url_lists.listed_captures(captures, spark.createDataFrame(entries, "list string, rule string, listed boolean, at timestamp"))
    assert {r.id: r.lists for r in found.collect()} == {i: _plainly_listed(url, at, entries) for i, url, at in cases}
    assert url_lists.listed_captures(captures.limit(0), spark.createDataFrame(entries, "list string, rule string, listed boolean, at timestamp")).isEmpty()


def test_lists_of_full_urls(spark):
    entries = spark.createDataFrame([(rule, rule, True, datetime(2024, 1, 1)) for rule in ("Host.test:8080", "http://page.test/a/?id=B", "both.test:81/x?q")], "list string, rule string, listed boolean, at timestamp")
    cases = {
        "http://host.test:8080/x": 1, "http://host.test/x": 0, "http://host.test:80/": 0, "http://page.test/a?id=B#top": 1, "http://page.test/a/?id=B": 1,
        "http://page.test/a?id=b": 0, "http://page.test/a": 0, "http://u:1@both.test:81/x?q": 1, "http://both.test/x?q": 0,
    }
    captures = spark.createDataFrame([(url, datetime(2024, 1, 2)) for url in cases], "url string, fetched_at timestamp")
    assert {r.url: len(r.lists) for r in url_lists.listed_captures(captures, entries).collect()} == cases
